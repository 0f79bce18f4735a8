"""Mix sources to target weights: temperature weights, realised as permuted blocks.

The token share of each source is raised to an exponent between 0 (all sources alike) and 1 (in
proportion). The exponent is bisected until small sources are repeated no more than a limit
allows, or until the mix has a wanted entropy. Each source is then read in as many passes as its
weight asks for, every pass in an order of its own, and the passes of all sources are dealt into
blocks that each hold the sources in their target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racetables.session import new_work_dir

MIDPOINTS = 15
#: 40 halvings: fewer leave a source just short of the whole passes that a limit allows.
STEPS = 10


def word_count(text: Column) -> Column:
    """Words between white space, as the measure of a text's tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def choose_exponent(totals: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """Bisect the exponent over ``totals`` (source, tokens).

    With ``max_repeats`` it is the smallest exponent at which no source is read more than that
    many times as often as the most thinly read one; with ``min_entropy`` (in nats) the largest
    one whose weights still have that entropy. Every pass over the totals tries 15 midpoints,
    which is four halvings at once.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("name either max_repeats or min_entropy")
    sources = totals.where("tokens > 0").withColumn("size", F.log(F.col("tokens").cast("double")))
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        tries = [low + (high - low) * i / (MIDPOINTS + 1) for i in range(1, MIDPOINTS + 1)]
        measures = []
        for i, a in enumerate(tries):
            power = F.exp(F.col("size") * a)
            entropy = F.log(F.sum(power)) - F.sum(power * F.col("size")) * a / F.sum(power)
            repeats = F.exp((F.max("size") - F.min("size")) * (1 - a))
            measures.append((repeats if min_entropy is None else entropy).alias(f"m{i}"))
        found = sources.agg(*measures).first()
        enough = [m is None or (m <= max_repeats if min_entropy is None else m < min_entropy) for m in found]
        first = enough.index(True) if True in enough else MIDPOINTS
        low, high = ([low, *tries][first], [*tries, high][first])
    return high if min_entropy is None else low


def source_weights(totals: DataFrame, exponent: float, budget: int | None = None) -> DataFrame:
    """weight and passes of each source of ``totals``. Without a ``budget`` of tokens the mix is
    as long as it takes to read every source at least once. Sources without tokens are read once."""
    power = F.when(F.col("tokens") > 0, F.exp(F.log(F.col("tokens").cast("double")) * exponent)).otherwise(0.0)
    weighted = totals.withColumn("power", power)
    least = F.min(F.when(F.col("tokens") > 0, F.col("power") / F.col("tokens")))
    whole, thinnest = weighted.agg(F.sum("power"), least).first()
    scale = (thinnest or 1.0) if budget is None else (whole or 1.0) / budget
    passes = F.when(F.col("tokens") > 0, F.round(F.col("power") / F.col("tokens") / scale, 9)).otherwise(1.0)
    return weighted.select("source", "tokens", (F.col("power") / (whole or 1.0)).alias("weight"), passes.alias("passes"))


def mix(
    docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None, budget: int | None = None,
    block_tokens: int = 1 << 24, cell_tokens: int = 1 << 22, seed: int = 7, tokens: Column | None = None,
) -> DataFrame:
    """Plan the mix of ``docs`` (doc_id, text, source).

    Returns one row for each time that a document is read: doc_id, source, text_key (a hash of
    the text), n_tokens, weight (of the source), pass (from 1), block and place (the order within
    the block). Each block of ``block_tokens`` tokens holds the sources in their weights, up to a
    document. Null sources form a source of their own; null and empty texts are read too.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "mixing")
    count = word_count(F.col("text")) if tokens is None else tokens
    docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), count.alias("n_tokens")).write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes")
    sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).write.parquet(f"{work}/totals")
    totals = spark.read.parquet(f"{work}/totals")
    exponent = choose_exponent(totals, None if min_entropy is not None else max_repeats, min_entropy)
    weights = source_weights(totals, exponent, budget).withColumnRenamed("source", "of")

    reads = (
        sizes.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil("passes").cast("int")))))
        .withColumn("place", F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", "pass", F.lit(seed)), 11) / F.lit(float(1 << 53)))
        .withColumn("cell", F.floor(F.col("place") * F.ceil((F.col("tokens") + 1) / F.lit(cell_tokens))))
    )
    # A source's running token count: over its cells first, then inside each cell, so that a
    # source with a large share of all documents is never ordered in one task.
    before = Window.partitionBy("source", "pass").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = reads.groupBy("source", "pass", "cell").agg(F.sum("n_tokens").alias("held"))
    cells = cells.select(
        F.col("source").alias("c_source"), F.col("pass").alias("c_pass"), F.col("cell").alias("c_cell"),
        F.coalesce(F.sum("held").over(before), F.lit(0)).alias("cell_start"),
    )
    inside = Window.partitionBy("source", "pass", "cell").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = reads.withColumn("in_cell", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(
        cells, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("pass") == F.col("c_pass")) & (F.col("cell") == F.col("c_cell"))
    )
    reached = F.col("pass") - 1 + (F.col("cell_start") + F.col("in_cell")) / F.greatest(F.col("tokens"), F.lit(1))
    length = weights.agg(F.sum(F.col("tokens") * F.col("passes"))).first()[0] or 0.0
    blocks = max(1, math.ceil(length / block_tokens))
    # Texts without words after the last word of a whole pass have reached its very end.
    return (
        placed.withColumn("reached", reached).where("reached < passes OR pass <= passes")
        .withColumn("block", F.least(F.floor(F.col("reached") / F.col("passes") * F.lit(blocks)), F.lit(blocks - 1)))
        .select("doc_id", "source", "text_key", "n_tokens", "weight", "pass", "block", "place")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix reads them, with all their columns."""
    reads = mix(docs, **options).groupBy("doc_id", "text_key").agg(F.max("pass").alias("reads"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(reads, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    return joined.withColumn("read", F.explode(F.sequence(F.lit(1), "reads"))).select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which document is read when, in a mix that reads small sources up to twice."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
