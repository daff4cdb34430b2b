"""Mixing of sources to target weights by Poisson replication.

Each source has a repetition rate: how often its documents should occur on average to give it
its target weight. Every document draws its number of copies from a Poisson distribution with
that mean, by inverting a number hashed from its id, so a rerun draws the same. No source needs
counting or sorting to hit its weight, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.plan import cut_lineage

#: Longest mean drawn at once. A higher rate is the sum of several draws with a share of it each.
DRAW_MEAN = 8.0
#: Copies that one draw can give; more have a probability below 1e-15 at DRAW_MEAN.
DRAW_COPIES = 40


def tempered_weights(documents: DataFrame, exponent: float = 0.7, source_column: str = "source") -> DataFrame:
    """Target weights (source, weight) that raise small sources: rows to the power ``exponent``."""
    return (documents.groupBy(F.col(source_column).alias("source"))
            .agg(F.pow(F.count("*").cast("double"), F.lit(exponent)).alias("weight")))


def repetition_rates(documents: DataFrame, weights: DataFrame, source_column: str = "source",
                     total: float = 1.0) -> DataFrame:
    """Rates (source, rate) at which the mix has ``total`` times the documents of the sources that
    have a weight, shared out in proportion to ``weights`` (source, weight)."""
    counts = documents.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("n"))
    own = counts.alias("c").join(weights.alias("w"), F.expr("c.source <=> w.source AND w.weight > 0"))
    own = own.select("c.source", "n", "weight")
    sums = own.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not sums.n:
        return own.select("source", F.lit(0.0).alias("rate"))
    return own.select("source", (F.col("weight") / sums.weight * (total * sums.n) / F.col("n")).alias("rate"))


def _cumulative(mean):
    """Probabilities of at most 0, 1, 2, ... copies at a Poisson mean."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(DRAW_COPIES)), start,
        lambda state, k: F.struct((state["term"] * mean / k).alias("term"), F.concat(
            state["sums"], F.array(F.element_at(state["sums"], -1) + state["term"] * mean / k)).alias("sums")),
        lambda state: state["sums"])


def mix_sources(documents: DataFrame, rates: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                seed: int = 0, copy_column: str | None = "copy") -> DataFrame:
    """Repeat every document by its drawn number of copies and shuffle the whole mix.

    ``rates`` has (source, rate); a null source matches a null rate row. Documents whose source
    has no rate, or a rate of 0, do not occur. ``copy_column`` numbers the copies of a document
    from 0. Rows with the same id and text get the same number of copies.
    """
    mean, draws = F.col("rate") / F.col("draws"), F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1))
    # Written out, so that Spark knows its size when it chooses how to join it.
    table = cut_lineage(rates.where("rate > 0").withColumn("draws", draws)
                        .select(F.col("source").alias("_source"), F.col("draws").alias("_draws"),
                                _cumulative(mean).alias("_sums")))
    uniform = lambda draw: (F.pmod(F.xxhash64(id_column, F.lit(seed), draw), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    copies = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.col("_draws")), F.lit(0),
        lambda total, draw: total + F.size(F.filter("_sums", lambda reached: reached < uniform(draw))))
    copy = copy_column or "_copy"
    mixed = (documents.join(table, F.col(source_column).eqNullSafe(F.col("_source")))
             .withColumn("_n", copies).where("_n > 0")
             .withColumn(copy, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
             .drop("_source", "_draws", "_sums", "_n"))
    place = F.xxhash64(id_column, copy, F.lit(seed + 1))
    shuffled = mixed.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
    return shuffled if copy_column else shuffled.drop("_copy")
