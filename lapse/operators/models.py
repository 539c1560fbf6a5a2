"""Boosted-tree churn models on ``spark.ml``: feature vectors, fitting with a two-round early
stop, per-round learning curves, scoring and split-count importances.

Training is distributed by ``GBTClassifier``; only the model, the per-round losses and the
class counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY = "msno"
LABEL = "is_churn"


@dataclass(frozen=True)
class Preset:
    """Learner settings. ``min_child_weight`` is the fewest rows that a leaf may hold. ``col_sample`` is drawn per split here rather than per tree."""

    rounds: int
    rate: float
    depth: int
    row_sample: float
    col_sample: float
    min_child_weight: float
    seed: int = 2017

    def classifier(self, features_col: str = "features", label_col: str = "label",
                   rounds: int | None = None, weight_col: str | None = None) -> GBTClassifier:
        weights = {"weightCol": weight_col} if weight_col else {}
        strategy = "all" if self.col_sample >= 1 else str(self.col_sample)
        return GBTClassifier(featuresCol=features_col, labelCol=label_col, lossType="logistic",
                             maxIter=rounds or self.rounds, stepSize=self.rate, maxDepth=self.depth,
                             subsamplingRate=self.row_sample, featureSubsetStrategy=strategy,
                             minInstancesPerNode=max(1, int(round(self.min_child_weight))),
                             seed=self.seed, **weights)


# The learner settings of the three training scripts and their cold-start models.
PRESETS = {
    "main": Preset(rounds=50, rate=0.05, depth=10, row_sample=0.5, col_sample=0.7, min_child_weight=10),
    "cold": Preset(rounds=50, rate=0.05, depth=5, row_sample=0.8, col_sample=1.0, min_child_weight=5),
    "bagged": Preset(rounds=150, rate=0.02, depth=7, row_sample=0.8, col_sample=0.8, min_child_weight=28),
    "bagged_cold": Preset(rounds=150, rate=0.02, depth=5, row_sample=0.8, col_sample=1.0, min_child_weight=10),
    "alt": Preset(rounds=100, rate=0.02, depth=7, row_sample=1.0, col_sample=1.0, min_child_weight=10),
    "alt_cold": Preset(rounds=100, rate=0.05, depth=5, row_sample=0.8, col_sample=1.0, min_child_weight=5),
}

# Rows that keep a task of a fit busy for longer than it takes to start.
ROWS_PER_FIT_TASK = 20_000


def fitted(preset: Preset, rows: DataFrame, n_rows: int, **options) -> GBTClassificationModel:
    """A model fitted on the ``n_rows`` rows of ``rows``, dealt out by user.

    Every level of every tree is a job of its own, in which each partition sends statistics of all nodes.
    So there are no more partitions than cores, and fewer for few rows. All are of equal size, however
    the rows were stored, and hold the same rows in the same order for the same users, so that
    the sampling doesn't depend on files.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, -(-n_rows // ROWS_PER_FIT_TASK)))
    return preset.classifier(**options).fit(rows.repartition(parts, KEY).sortWithinPartitions(KEY, "label"))


# Rounds without improvement of the held-out loss after which training stops.
PATIENCE = 2


def filled(df: DataFrame, features: list[str], fill: float | dict[str, float] = 0.0) -> list[Column]:
    """The features as DOUBLE with NULLs replaced (one value, or one per feature)."""
    def value(f: str) -> float:
        return fill.get(f, 0.0) if isinstance(fill, dict) else fill
    return [F.coalesce(F.col(f).cast("double"), F.lit(float(value(f)))).alias(f) for f in features]


def feature_vectors(df: DataFrame, features: list[str], fill: float | dict[str, float] = 0.0,
                    keep: tuple[str, ...] = (KEY, LABEL)) -> DataFrame:
    """``keep`` columns, ``label`` as INT when a label is kept, and a ``features`` vector."""
    cols = [F.col(c) for c in keep if c in df.columns]
    if LABEL in df.columns and LABEL in keep:
        cols.append(F.col(LABEL).cast("int").alias("label"))
    base = df.select(*cols, *filled(df, features, fill))
    return VectorAssembler(inputCols=features, outputCol="features").transform(base).drop(*features)


def feature_matrix(df: DataFrame, features: list[str], fill: float = 0.0) -> DataFrame:
    """``msno``, integer ``label`` and the features as ``ARRAY<DOUBLE>`` in the given order."""
    return (feature_vectors(df, features, fill)
            .select(KEY, "label", vector_to_array("features").alias("features")))


def score(model: GBTClassificationModel, vectors: DataFrame, out: str = "score") -> DataFrame:
    """Churn probability per row, with every input column except the vector kept."""
    scored = model.transform(vectors)
    keep = [c for c in vectors.columns if c != "features"]
    return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def round_losses(model: GBTClassificationModel, vectors: DataFrame) -> list[float]:
    """Mean log loss after each round. Spark's logistic loss is twice the usual one."""
    return [x / 2 for x in model.evaluateEachIteration(vectors)]


def stopping_round(valid_losses: list[float], patience: int = PATIENCE) -> tuple[int, int]:
    """(best round, last round built): training stops ``patience`` rounds after the last
    improvement of the held-out loss, or at the last round."""
    best, best_loss = 1, float("inf")
    for r, loss in enumerate(valid_losses, start=1):
        if loss < best_loss:
            best, best_loss = r, loss
        elif r - best >= patience:
            return best, r
    return best, len(valid_losses)


@dataclass
class FitResult:
    """A model and its losses per round. Without rows of both outcomes there is no model, and
    ``constant`` is every score."""

    model: GBTClassificationModel | None
    best_round: int
    last_round: int
    train_losses: list[float]
    valid_losses: list[float]
    constant: float | None = None

    def score(self, vectors: DataFrame) -> DataFrame:
        if self.model is None:
            return vectors.drop("features").withColumn("score", F.lit(float(self.constant)))
        return score(self.model, vectors)


def first_trees(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after ``rounds`` rounds. Boosting only ever adds trees, so this equals a
    fit with fewer rounds and the same seed."""
    trees, weights = model._call_java("trees"), model.treeWeights[:rounds]
    jvm = SparkContext._active_spark_context._jvm
    kind = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    tree_array = SparkContext._gateway.new_array(kind, rounds)
    weight_array = SparkContext._gateway.new_array(SparkContext._gateway.jvm.double, rounds)
    for i in range(rounds):
        tree_array[i], weight_array[i] = trees[i], float(weights[i])
    cut = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{model.uid}_{rounds}", tree_array, weight_array, model.numFeatures, model.numClasses)
    return model._copyValues(GBTClassificationModel(cut))


def fit_with_early_stop(fit_rows: DataFrame, valid_rows: DataFrame, preset: Preset) -> FitResult:
    """Fits up to ``preset.rounds`` rounds, finds where the held-out loss stopped improving,
    and keeps the trees up to the best round."""
    churners, stayers = class_counts(fit_rows)
    if not churners or not stayers:
        return FitResult(None, 0, 0, [], [], constant_share(churners, stayers))
    full = fitted(preset, fit_rows, churners + stayers)
    if valid_rows.isEmpty():
        return FitResult(full, preset.rounds, preset.rounds, round_losses(full, fit_rows), [])
    train_losses = round_losses(full, fit_rows)
    valid_losses = round_losses(full, valid_rows)
    best, last = stopping_round(valid_losses)
    model = full if best == len(valid_losses) else first_trees(full, best)
    return FitResult(model, best, last, train_losses[:last], valid_losses[:last])


def class_counts(df: DataFrame, label: str = "label") -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def constant_share(churners: int, stayers: int) -> float:
    """The score of users where no model can be fitted: the churn share, 0.5 without any user."""
    return churners / (churners + stayers) if churners + stayers else 0.5


def fit_or_constant(fit_rows: DataFrame, score_rows: DataFrame, preset: Preset) -> DataFrame:
    """``score_rows`` without their vectors, with a ``score`` from a model fitted on ``fit_rows``;
    without fit rows every score is 0.5, and with a single class it is that class's share (0 or 1)."""
    p, n = class_counts(fit_rows)
    if p == 0 or n == 0:
        return score_rows.drop("features").withColumn("score", F.lit(constant_share(p, n)))
    return score(fitted(preset, fit_rows, p + n), score_rows)


def split_importances(spark: SparkSession, model: GBTClassificationModel, features: list[str],
                      path: str) -> DataFrame:
    """Per feature used in a split: ``fscore``, the number of splits on it over all trees, and
    ``gain``, its share of the total split gain; most used first.

    The model is saved under ``path`` and its node table read back with Spark, so the count
    runs over the stored nodes rather than a printed description.
    """
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("nodeData.*")
    internal = nodes.where(F.col("leftChild") >= 0)
    names = spark.createDataFrame(list(enumerate(features)), "featureIndex int, feature string")
    per = internal.groupBy(F.col("split.featureIndex").alias("featureIndex")).agg(
        F.count("*").alias("fscore"), F.sum("gain").alias("_gain"))
    # One row per feature used, so the total over all of them is a small single-partition sum.
    share = F.col("_gain") / F.sum("_gain").over(Window.partitionBy())
    return (per.join(F.broadcast(names), "featureIndex")
            .select("feature", "fscore", share.alias("gain"))
            .orderBy(F.desc("fscore"), "feature"))
