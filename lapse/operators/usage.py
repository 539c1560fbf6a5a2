"""Listening statistics per user over day windows that end before a cutoff.

A window ``(name, from_days, to_days)`` covers ``[T - from_days, T - to_days]`` with both ends
included, so a boundary day falls in two adjacent windows. The logs are scanned once, filtered at
the Parquet scan to the overall date range, and shuffled once on ``msno``. A user's rows are then
gathered in one list, from whose sorted values all statistics of all windows are read. Approximate
statistics, and those of users with very many rows, are conditional aggregates instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.dates import as_date, date_key, parse_int_date
from lapse.operators.keys import hot_keys, key_filter
from lapse.operators.quantiles import split_exact_medians
from lapse.sources.schemas import USAGE_METRICS

KEY = "msno"

# The standard windows in days before the cutoff: the last month and the one before it,
# the last week and the one before it, and two 336-day spans about one and two years back.
MONTH_WINDOWS = (("last_1_month", 30, 0), ("last_2_month", 60, 30))
WEEK_WINDOWS = (("last_1_week", 7, 0), ("last_2_week", 14, 7))
YEAR_WINDOWS = (("last_1_year", 640, 305), ("last_2_year", 1005, 670))

STATS = ("mean", "max", "min", "median")


def complete_logs(logs: DataFrame) -> DataFrame:
    """Typed usage rows: date as DATE, metrics as DOUBLE, rows with any NULL (or a date that
    is not a real day) dropped. Repeats and several rows per user-day are kept."""
    metrics = [c for c in logs.columns if c not in (KEY, "date")]
    typed = logs.select(KEY, parse_int_date("date").alias("date"),
                        *[F.col(m).cast("double").alias(m) for m in metrics])
    return typed.dropna("any")


def window_bounds(cutoff, windows) -> tuple[dt.date, dt.date]:
    t = as_date(cutoff)
    lo = min(t - dt.timedelta(days=a) for _, a, _ in windows)
    hi = max(t - dt.timedelta(days=b) for _, _, b in windows)
    return lo, hi


def _raw_in_range(logs: DataFrame, cutoff, windows) -> DataFrame:
    lo, hi = window_bounds(cutoff, windows)
    return logs.where(F.col("date").between(date_key(lo), date_key(hi)))


def logs_in_range(logs: DataFrame, cutoff, windows) -> DataFrame:
    """Complete log rows inside the union of the windows; the integer-date range reaches the
    Parquet scan."""
    lo, hi = window_bounds(cutoff, windows)
    return complete_logs(_raw_in_range(logs, cutoff, windows)).where(F.col("date").between(F.lit(lo), F.lit(hi)))


# A user with more rows than this inside the windows' range is "heavy": its exact medians
# come from split_exact_medians, which spreads one group over many tasks. Everyone else's rows are
# gathered per user, at most this many.
HOT_ROWS = 200_000


def _stat(stat: str, value: Column, approx_accuracy: int | None) -> Column:
    if stat == "mean":
        return F.avg(value)
    if stat == "max":
        return F.max(value)
    if stat == "min":
        return F.min(value)
    if approx_accuracy:
        return F.percentile_approx(value, 0.5, approx_accuracy).cast("double")
    return F.median(value)


def _window_exprs(t: dt.date, windows, metrics):
    """(column name, stat, metric, value-in-window expression) in output order."""
    out = []
    for name, a, b in windows:
        inside = F.col("date").between(F.lit(t - dt.timedelta(days=a)), F.lit(t - dt.timedelta(days=b)))
        for stat in STATS:
            for m in metrics:
                out.append((f"{name}_{stat}_{m}", stat, m, name, F.when(inside, F.col(m))))
    return out


def _gathered_stats(rows: DataFrame, t: dt.date, windows, metrics) -> DataFrame:
    """The statistics of users whose rows fit in a list each."""
    users = rows.groupBy(KEY).agg(F.collect_list(F.struct("date", *metrics)).alias("_rows"))

    def inside(a: int, b: int):
        return lambda r: r["date"].between(F.lit(t - dt.timedelta(days=a)), F.lit(t - dt.timedelta(days=b)))

    users = users.select(KEY, *[F.filter("_rows", inside(a, b)).alias(name) for name, a, b in windows])
    names = [(name, m) for name, _, _ in windows for m in metrics]
    # A field of a list of structs is the list of that field's values.
    users = users.select("*", *[F.array_sort(F.col(name)[m]).alias(f"{name}_{m}") for name, m in names])
    out = []
    for name, m in names:
        values = F.col(f"{name}_{m}")
        n = F.size(values)
        middle = F.get(values, F.floor((n - 1) / 2).cast("int")) * 0.5 + F.get(values, F.floor(n / 2).cast("int")) * 0.5
        # Sums follow the order of the logs: sorted, impossibly large values would swallow the others.
        total = F.aggregate(F.col(name)[m], F.lit(0.0), lambda s, v: s + v)
        stats = {"mean": F.try_divide(total, n), "max": F.get(values, n - 1), "min": F.get(values, F.lit(0)), "median": middle}
        out += [value.alias(f"{name}_{stat}_{m}") for stat, value in stats.items()]
    return users.select(KEY, *out)


def usage_window_stats(spine: DataFrame, logs: DataFrame, cutoff, windows,
                       metrics=USAGE_METRICS, approx_accuracy: int | None = None,
                       hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per spine user with ``<window>_<stat>_<metric>`` for mean, max, min and median.

    Values are NULL where the user has no row in the window; days without a row are absent,
    not zero. Medians are exact (middle pair averaged) unless ``approx_accuracy`` is given;
    then a mergeable quantile sketch with rank error about ``1 / approx_accuracy`` is used,
    whose memory does not grow with a user's row count. Exact medians of users with more than
    ``hot_rows`` rows in range are computed by value-range splitting instead of per group.
    """
    t = as_date(cutoff)
    rows = logs_in_range(logs, t, windows)
    exprs = _window_exprs(t, windows, metrics)
    names = [e[0] for e in exprs]
    if approx_accuracy:
        per_user = rows.groupBy(KEY).agg(*[_stat(s, v, approx_accuracy).alias(n) for n, s, _, _, v in exprs])
        return spine.select(KEY).join(per_user, KEY, "left").select(KEY, *names)
    # Counting raw rows reads two columns; incomplete rows may send a user to the split path,
    # which gives the same result.
    heavy_users, n_heavy = hot_keys(_raw_in_range(logs, t, windows).select(KEY), KEY, hot_rows)
    if n_heavy == 0:
        per_user = _gathered_stats(rows, t, windows, metrics)
        return spine.select(KEY).join(per_user, KEY, "left").select(KEY, *names)
    heavy_users = key_filter(heavy_users, n_heavy)
    light = rows.join(heavy_users, KEY, "left_anti")
    heavy = rows.join(heavy_users, KEY, "left_semi")
    light_stats = _gathered_stats(light, t, windows, metrics)
    plain = [(n, s, v) for n, s, _, _, v in exprs if s != "median"]
    heavy_plain = heavy.groupBy(KEY).agg(*[_stat(s, v, None).alias(n) for n, s, v in plain])
    # First the few windows that hold a row, then its metrics, so that no row is repeated for the others.
    held = F.explode(F.array(*[F.when(F.col("date").between(F.lit(t - dt.timedelta(days=a)), F.lit(t - dt.timedelta(days=b))), F.lit(name))
                               for name, a, b in windows]))
    in_window = heavy.withColumn("_window", held).where(F.col("_window").isNotNull())
    long = in_window.select(KEY, "_window", F.explode(F.array(*[
        F.struct(F.lit(m).alias("_metric"), F.col(m).alias("_v")) for m in metrics])).alias("_e")
    ).select(KEY, F.concat_ws("_median_", "_window", "_e._metric").alias("_name"), "_e._v")
    medians = split_exact_medians(long, [KEY, "_name"], "_v", out="_median")
    heavy_medians = medians.groupBy(KEY).pivot("_name", [n for n, s, *_ in exprs if s == "median"]).agg(F.first("_median"))
    heavy_stats = heavy_plain.join(heavy_medians, KEY, "left").select(KEY, *names)
    per_user = light_stats.select(KEY, *names).unionByName(heavy_stats)
    return spine.select(KEY).join(per_user, KEY, "left").select(KEY, *names)


DAY_SECONDS = 86_400


def row_fault(logs: DataFrame):
    """The first reason why a row cannot be true, or NULL."""
    songs = [c for c in logs.columns if c.startswith("num_")]
    incomplete = negative = F.lit(False)
    for c in logs.columns:
        incomplete = incomplete | F.col(c).isNull()
    for c in songs:
        negative = negative | (F.col(c) < 0)
    seconds = F.col("total_secs")
    return (F.when(incomplete, "incomplete").when(parse_int_date("date").isNull(), "bad_date")
            .when(negative | F.isnan(seconds) | (seconds < 0) | (seconds > DAY_SECONDS), "bad_value"))
