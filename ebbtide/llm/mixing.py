"""Mixing of sources to target weights.

Each source gets a share of the mixture in proportion to its weight, but at
most ``max_epochs`` times its own words.  What capped sources cannot take is
shared out again by weight until no source is above its cap (water-filling).
A source that gives ``2.3`` times its words repeats every document twice and
a seeded selection of 30% of its words once more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbtide.llm.tables import WORD, unused, written
from ebbtide.plans.joins import broadcast_if_bounded

MAX_EPOCHS = 2.0
SHARE = 1.5
SEED = 17


def word_count(text: str | Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(docs: DataFrame, id_col: str, text_col: str, seed: int) -> Column:
    """The place of a document in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])


def fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``.

    The level is the words given for each unit of weight.  It only rises from
    step to step, and each step caps at least one more source.
    """
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        full = cap <= level * F.col("weight")
        capped, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0))).first()
        rise = (budget - capped) / open_weight if open_weight else level
        if rise <= level:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")))
        level = rise


def plan_mixture(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", share: float = SHARE,
                 max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document enters the mixture.

    ``weights`` holds ``source, weight``; without it, and for sources that it
    lacks, the weight is 1.  The mixture has ``share`` times the words of all
    documents.  Returns two tables: ``doc_id, source, size, draw`` for each
    row, and for each source ``source, source_size, target, whole, last_draw``:
    a document is taken ``whole`` times, and once more if its draw is not
    above ``last_draw``.

    Rows without source form a source of their own.  Null and empty texts have
    no words.  Equal rows are taken equally often.
    """
    sized = written(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size"), _draw(docs, id_col, text_col, seed).alias("draw")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("n_docs"))
    if weights is not None:
        given = weights.select(F.col("source").alias("of"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    else:
        sources = sources.withColumn("weight", F.lit(1))
    sources = written(sources.fillna(1, ["weight"]))
    words, n_docs, n_sources = sources.agg(
        F.sum("source_size"), F.sum("n_docs"), F.count("*")).first()
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    filled = written(
        fill(sources, share * (words or 0), max_epochs).withColumn("whole", whole)
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source", "source_size", "target", "whole", "rest"))
    last = _last_draws(sized, filled, n_sources, slices=math.isqrt(n_docs or 0) + 1)
    plan = filled.drop("rest").join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return sized, broadcast_if_bounded(written(plan), n_sources)


def _last_draws(sized: DataFrame, filled: DataFrame, n_sources: int, slices: int) -> DataFrame:
    """Up to which draw a source's documents come nearest to ``rest`` words.

    The draws of a source are cut into slices, so that running sums are first
    taken over slices and then only inside the one that the limit falls into.
    """
    part = F.floor((F.col("draw") / 2.0**64 + 0.5) * slices)
    rest = broadcast_if_bounded(filled.select(F.col("source").alias("of"), "rest"), n_sources)
    in_order = Window.partitionBy("source").orderBy("part")
    edges = (
        sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(in_order))
        .join(rest, F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("upto") - F.col("words") <= F.col("rest"))
        .groupBy("of").agg(F.max_by(F.struct("part", F.col("upto") - F.col("words"), "rest"), "part")
                           .alias("edge"))
        .select("of", F.col("edge.part").alias("edge"), F.col("edge.col2").alias("before"),
                F.col("edge.rest").alias("rest")))
    inside = sized.withColumn("part", part).join(
        broadcast_if_bounded(edges, n_sources),
        F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("edge")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("draw", "size"))
    inside = inside.withColumn("middle", upto - F.col("size") / 2)
    # Where no document of the slice is taken, all draws before it are.
    start = ((F.col("edge") / slices - 0.5) * 2.0**64).cast("long")
    return inside.groupBy("of").agg(F.coalesce(
        F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))),
        F.min(F.least(start, F.col("draw") - 1))).alias("last_draw"))


def _times(draw: Column) -> Column:
    extra = F.coalesce(draw <= F.col("last_draw"), F.lit(False)).cast("long")
    return F.col("whole") + extra


def mixture_counts(docs: DataFrame, weights: DataFrame | None = None, **options) -> DataFrame:
    """``doc_id, source, size, source_size, target, times, taken`` for every
    row; ``options`` are those of :func:`plan_mixture`."""
    sized, sources = plan_mixture(docs, weights, **options)
    return (sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("times", _times(F.col("draw")))
            .select("doc_id", "source", "size", "source_size", "target", "times",
                    (F.col("size") * F.col("times")).alias("taken")))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source", seed: int = SEED,
                  **options) -> DataFrame:
    """The mixture itself: each row as often as it is taken, all columns kept.

    Documents without words are neither wanted nor unwanted; they follow the
    same draw.
    """
    _, sources = plan_mixture(docs, weights, id_col, text_col, source_col, seed=seed, **options)
    times = unused(docs, "times")
    of = unused(docs, "mixed_source")
    plan = sources.select(F.col("source").alias(of), F.struct("whole", "last_draw").alias(times))
    extra = _draw(docs, id_col, text_col, seed) <= F.col(f"{times}.last_draw")
    count = F.col(f"{times}.whole") + F.coalesce(extra, F.lit(False)).cast("long")
    return (docs.join(plan, docs[source_col].eqNullSafe(F.col(of)))
            .withColumn(times, F.explode(F.array_repeat(F.lit(1), count.cast("int"))))
            .select(*[docs[c] for c in docs.columns]))


def cyclic_weights(docs: DataFrame, source_col: str = "source",
                   cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in code point order, null
    last; the table has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    return docs.select(source_col).distinct().select(
        F.col(source_col).alias("source"),
        F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight"))
