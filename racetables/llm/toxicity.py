"""Score texts for toxicity with boosted trees over a few dense features.

Which words and word stems mark toxic texts is learnt from labelled rows, beside a short list of
common insults. Stems find the inflected forms that labelled rows don't hold.
The features are how dense such words are, how close they stand to someone being addressed, and
how much a text shouts or disguises its words. Isotonic regression on rows that the trees have not
seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.session import new_work_dir

#: Common insults, to have a lexicon where labels are few.
INSULTS = frozenset("bastard bitch clown coward dumb fool garbage idiot imbecile jerk liar loser moron pathetic pig scum shit stupid trash ugly vermin worthless".split())
#: Words that address someone, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre ti tu usted".split())
#: Characters used in place of letters: 0 for o, 1 for i, 3 for e, 4 and @ for a, 5 and $ for s, 7 for t.
DISGUISE = str.maketrans("01345@$7", "oieasast", "*.-_")
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"(?<!\w)[^\W\d_]+(?:[013457@$*._-][^\W\d_]+)+(?!\w)")
FEATURES = 9
NEAR = 5
STEM_LETTERS = (4, 5)


def stems(word: str) -> list[str]:
    """The beginnings of a longer word, marked by a hyphen."""
    return [word[:n] + "-" for n in STEM_LETTERS if len(word) > n]


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Lexicon densities and counts, closeness to the second person, capitals, punctuation and
    disguised words of a text. Null and empty texts have all features 0."""
    if not text:
        return [0.0] * FEATURES
    words = WORD.findall(text.lower())
    count = max(1, len(words))
    forms = set(words)
    marks = {w for w in forms if w in lexicon or not lexicon.isdisjoint(stems(w))}
    insults = INSULTS & forms
    both = marks | insults
    hidden = [w for w in (m.translate(DISGUISE) for m in DISGUISED.findall(text.lower())) if w in lexicon or w in INSULTS]
    places = [i for i, w in enumerate(words) if w in both] if both else []
    close = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in places)
    learnt = sum(words[i] in marks for i in places)
    common = sum(words[i] in insults for i in places)
    return [
        learnt / count, float(len(marks)), common / count, float(len(insults)), close / count,
        sum(text.count(c) for c in set(text) if c.isupper()) / len(text), (text.count("!") + text.count("?")) / count,
        len(hidden) / count, float(len(hidden)),
    ]


def with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """Replace the last column of ``docs``, the text to judge, by its features."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py(), lexicon) for text in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))], names=[*batch.schema.names[:-1], "features"])

    kept = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes[:-1])
    return docs.mapInArrow(extract, f"{kept}, features array<double>").withColumn("features", array_to_vector("features"))


def learn_lexicon(sample: DataFrame, size: int = 200, certainty: float = 3.5, least_odds: float = 20.0) -> frozenset[str]:
    """The words and stems of ``sample`` (toxic, text) that mark toxic texts most certainly: how much more
    often toxic texts hold them is at least ``certainty`` standard errors and ``least_odds`` to 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist(), strict=True):
                forms = set(WORD.findall((text or "").lower()))
                held[toxic].update({"", *forms, *(stem for form in forms for stem in stems(form))})
        words = list(held[0] | held[1])
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "clean": pa.array([held[0][w] for w in words], pa.int64()), "toxic": pa.array([held[1][w] for w in words], pa.int64())})

    words = sample.select("toxic", "text").mapInArrow(count, "word string, clean long, toxic long")
    words = words.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = words.where("word = ''").first()
    if total is None or not total.toxic or not total.clean:
        return frozenset()
    odds = F.log((F.col("toxic") + 0.5) / (total.toxic - F.col("toxic") + 0.5)) - F.log((F.col("clean") + 0.5) / (total.clean - F.col("clean") + 0.5))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = words.where("word <> ''").withColumn("certain", odds / error).where((F.col("certain") >= certainty) & (odds >= F.log(F.lit(least_odds))))
    return frozenset(row.word for row in best.orderBy(F.desc("certain"), "word").limit(size).collect())


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, toxic).

    Rows whose crc32(doc_id as text) leaves 0 modulo 5 are held out from learning. Of the others,
    at most about ``sample_rows`` are used, drawn by a hash of their ids. Null ids are never learnt
    from. Returns row (the columns of ``docs``), held_out, score (the probability of being toxic)
    and predicted (1 from a score of 0.5). Without labels of both kinds every text gets the share
    of toxic labels. Null and empty texts are scored like any other. The lexicon has the 200 words and
    stems that mark toxic texts most surely.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(fold != 0).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < F.lit(share * (1 << 53)))
    drawn = drawn.select(F.col("doc_id").alias("_id"), "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0).alias("calibrate"))
    # The sample is bounded by sample_rows, so it can go to every executor.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("toxic", "calibrate", "text")
    path = f"{new_work_dir(docs.sparkSession, 'toxicity')}/sample"
    sample.write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    lexicon = learn_lexicon(sample)
    rows = with_features(sample, lexicon).withColumn("label", F.col("toxic").cast("double")).repartition(2).cache()
    kinds = {r.label: r.n for r in rows.where("NOT calibrate").groupBy("label").agg(F.count("*").alias("n")).collect()}
    ready = with_features(docs.select(F.col("doc_id").alias("_id"), F.struct(*docs.columns).alias("row"), F.col("text").alias("_text")), lexicon)
    if len(kinds) < 2:
        score = F.lit(float(max(kinds, default=0.0)))
    else:
        trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, maxBins=64, checkpointInterval=-1).fit(rows.where("NOT calibrate"))
        raw = vector_to_array("probability")[1]
        seen = trees.transform(rows.where("calibrate")).withColumn("raw", raw).select("label", "raw")
        steps = IsotonicRegression(featuresCol="raw").fit(seen) if not seen.isEmpty() else None
        ready = trees.transform(ready).withColumn("raw", raw).drop("prediction")
        if steps is not None:
            ready = steps.transform(ready)
        # A hundredth of the trees' own output keeps the order within a step of the calibration.
        score = F.lit(0.99) * (F.col("prediction") if steps is not None else F.col("raw")) + F.lit(0.01) * F.col("raw")
    rows.unpersist()
    fold = F.crc32(F.col("_id").cast("string").cast("binary")) % 5
    return ready.select("row", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")).select("row.doc_id", "held_out", "score", "predicted")
