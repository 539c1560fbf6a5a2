"""Scores per user: the carry-forward rule, routing by cohort, summaries and log loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.operators.quantiles import ordered_positions, split_exact_quantiles

KEY = "msno"

# The rule baseline's scores: a past stayer, a past churner, a user without a label.
STAYER_SCORE, CHURNER_SCORE, UNLABELLED_SCORE = 0.05, 0.95, 0.1

# Scores are clipped to [EPS, 1 - EPS] before taking logs.
EPS = 1e-15


def carry_forward_baseline(scoring: DataFrame, labels: DataFrame) -> DataFrame:
    """Each scoring user keeps last period's outcome. A user listed with both labels counts
    as a stayer (the lower label wins)."""
    last = labels.groupBy(KEY).agg(F.min("is_churn").alias("_label"))
    score = (F.when(F.col("_label") == 0, F.lit(STAYER_SCORE))
             .when(F.col("_label") == 1, F.lit(CHURNER_SCORE))
             .otherwise(F.lit(UNLABELLED_SCORE)))
    return scoring.select(KEY).join(last, KEY, "left").select(KEY, score.alias("is_churn"))


def route_by_cohort(cohorts: DataFrame, sources: dict[str, DataFrame | Column | float],
                    default: float = 0.5) -> DataFrame:
    """Scores each user from the source of its cohort and appends the parts.

    A source is a DataFrame of ``(msno, score)`` for that cohort's users, or a constant. A
    cohort without a source, or a user missing from its DataFrame, gets ``default``.
    """
    parts = []
    for cohort in sorted(sources):
        src = sources[cohort]
        users = cohorts.where(F.col("cohort") == cohort).select(KEY, "cohort")
        if isinstance(src, DataFrame):
            part = users.join(src.select(KEY, "score"), KEY, "left").select(
                KEY, "cohort", F.coalesce(F.col("score").cast("double"), F.lit(default)).alias("score"))
        else:
            value = src if isinstance(src, Column) else F.lit(float(src))
            part = users.select(KEY, "cohort", value.cast("double").alias("score"))
        parts.append(part)
    rest = cohorts.where(~F.col("cohort").isin(list(sources))).select(
        KEY, "cohort", F.lit(float(default)).alias("score"))
    out = rest
    for part in parts:
        out = out.unionByName(part)
    return out


def score_summary(scored: DataFrame, score: str = "score", group: str = "cohort") -> DataFrame:
    """Per group: mean, largest and smallest score, rows scored and rows above one half."""
    return scored.groupBy(group).agg(
        F.avg(score).alias("mean_score"), F.max(score).alias("max_score"),
        F.min(score).alias("min_score"), F.count("*").alias("rows"),
        F.count_if(F.col(score) > 0.5).alias("above_half"))


def clipped_log_loss_terms(p: Column, y: Column) -> Column:
    """Per-row cross-entropy with the score clipped away from 0 and 1; a missing score
    raises instead of being clipped to a number."""
    checked = F.when(p.isNull(), F.raise_error(F.lit("missing score"))).otherwise(p)
    q = F.least(F.greatest(checked, F.lit(EPS)), F.lit(1 - EPS))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def log_loss(df: DataFrame, score: str = "score", label: str = "is_churn") -> DataFrame:
    """Mean clipped binary cross-entropy and the number of rows."""
    term = clipped_log_loss_terms(F.col(score).cast("double"), F.col(label).cast("double"))
    return df.agg(F.avg(term).alias("log_loss"), F.count("*").alias("rows"))


def score_distribution(scores: dict[str, DataFrame], score: str = "is_churn") -> DataFrame:
    """One row per named score list: n, mean, sample deviation, minimum, quartiles and maximum.

    Quartiles interpolate linearly between neighbouring scores. They come from ranks over ranges of
    scores, so no task holds all scores of a list. A list without rows has n = 0 and NULL elsewhere.
    """
    every = None
    for name, rows in scores.items():
        own = rows.select(F.lit(name).alias("job"), F.col(score).cast("double").alias("_score"))
        every = own if every is None else every.unionByName(own)
    value = F.col("_score")
    plain = every.groupBy("job").agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"),
                                     F.min(value).alias("min"), F.max(value).alias("max"))
    quartiles = split_exact_quantiles(every, ["job"], "_score", {f"p{q}": q / 100 for q in (25, 50, 75)})
    names = every.sparkSession.createDataFrame([(name,) for name in scores], "job string")
    return names.join(plain, "job", "left").join(quartiles, "job", "left").select(
        "job", F.coalesce("n", F.lit(0)).alias("n"), "mean", "stddev", "min", "p25", "p50", "p75", "max")


def calibration_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted and actual churn in bands of equal size (msno, is_churn and score are read; no row
    may occur twice), band 1 holding the highest scores.

    Sizes differ by at most one, larger bands first; fewer rows than bands give one band each.
    ``captured`` is the share of all churners in this and higher bands, NULL if there are none.
    Places come from ranges of scores, so no task sorts all rows; only the bands are added up in one.
    """
    total = scored.count()
    size, larger = divmod(total, bands)
    ranked = ordered_positions(scored.withColumn("_down", -F.col("score")), [], ["_down", KEY, "is_churn"], out="_place")
    place = F.col("_place") - 1
    in_larger = larger * (size + 1)
    band = (F.when(place < in_larger, F.floor(place / (size + 1)))
            .otherwise(larger + F.floor((place - in_larger) / max(size, 1))) + 1).cast("int")
    rows = ranked.groupBy(band.alias("band")).agg(
        F.count("*").alias("pairs"), F.min("score").alias("min_score"), F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"), F.count_if(F.col("is_churn") == 1).alias("churners"))
    reached = F.sum("churners").over(Window.orderBy("band"))
    return rows.select("*", (F.col("churners") / F.col("pairs")).alias("churn_share"),
                       F.try_divide(reached, F.sum("churners").over(Window.partitionBy())).alias("captured"))
