"""Mixing text sources to target weights, with a cap on how often a source may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.staging import WORD, staged

# Documents of a source are drawn in seeded cells, so a large source is spread over many tasks.
CELLS = 4096


def word_count(text: str | Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the sources of ``docs`` in code point order, a null source last, weigh
    ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().withColumn("weight", cycle[F.pmod(place, F.lit(len(weights)))])


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, weight, source_size): its share of ``budget``.

    Shares follow the weights, but none exceeds ``max_epochs`` times the source's size: what a
    full source cannot take is dealt to the others by weight, until no target is above its cap.
    If all caps together are below the budget, every source is full. Sources with a null,
    negative or zero weight get 0. Each step is one aggregate with one row as its result.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level = 0.0
    while True:
        full = F.lit(level) * weight >= cap
        taken, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full & (weight > 0), cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0))).first()
        risen = (budget - taken) / open_weight if open_weight > 0 else level
        if risen <= level:
            return sources.withColumn("target", F.least(cap, F.lit(level) * weight))
        level = risen


def mix_sources(sized: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often the mixture takes each document.

    ``sized`` has doc_id, source and size (words); ``weights`` has source and weight, one row
    per source. The mixture holds ``share`` times all words. A source is repeated as often as its
    target holds it whole; the rest comes from a seeded draw of its documents, taken in order
    until the target is reached, so a source misses its target by less than half a document.

    Returns the rows and columns of ``sized`` with source_size, target, copies and taken (words,
    repeats counted) added or replaced. A null source is a source like others. Rows of a source
    without a weight, and empty documents, are taken as often as their source is repeated whole
    (0 without a weight). Repeated rows are drawn separately. Without rows the result is empty.
    """
    rows = sized.drop("source_size", "target", "copies", "taken")
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = rows.withColumn("_draw", draw).withColumn("_cell", F.pmod("_draw", F.lit(CELLS)))
    cells = staged(rows.groupBy("source", "_cell").agg(F.sum("size").alias("_cell_size")), "mix")
    total = cells.agg(F.sum("_cell_size")).first()[0] or 0
    sources = cells.groupBy("source").agg(F.sum("_cell_size").alias("source_size"))
    sources = sources.join(weights.select(F.col("source").alias("_source"), "weight"),
                           F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    filled = fill_targets(staged(sources, "mix"), share * total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    filled = filled.select(F.col("source").alias("_source"), "source_size", "target", F.floor(epochs).alias("_whole"),
                           (F.col("target") - F.floor(epochs) * F.col("source_size")).alias("_rest"))

    along = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    plan = (cells.withColumn("_before", F.coalesce(F.sum("_cell_size").over(along), F.lit(0)))
            .join(filled, F.col("source").eqNullSafe(F.col("_source")))
            .select("_source", F.col("_cell").alias("_at"), "source_size", "target", "_whole", "_rest", "_before",
                    ((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_cell_size") > F.col("_rest"))).alias("_edge")))
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_at")))
    # Only the cell in which the target is reached needs the order of its documents.
    inside = Window.partitionBy("source").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.where("_edge").withColumn(
        "_drawn", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2 <= F.col("_rest"))
    clear = placed.where("not _edge").withColumn("_drawn", F.col("_before") < F.col("_rest"))
    copies = (F.col("_whole") + F.col("_drawn").cast("long")).cast("long")
    added = {"copies": copies, "taken": copies * F.col("size")}
    keep = [*rows.columns[:-2], "source_size", "target", "copies", "taken"]
    return clear.unionByName(edge).withColumns(added).select(*keep)
