"""Athletes found although their name is spelt slightly differently.

Two names are at most one edit apart exactly when leaving out at most one character of each can make them
equal. So every name is listed under itself and under itself without each of its characters, and an
equi-join of these lists finds all candidates without comparing everybody with everybody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import WS
from .joins import null_safe_join


def plain_name(name: Column) -> Column:
    """A name in lower case, with е for ё and one space for each run of white space."""
    return F.regexp_replace(F.translate(F.lower(name), "ё", "е"), f"{WS}+", " ")


def _shortened(name: Column) -> Column:
    """The name itself and all that leaving out one of its characters gives, each once."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    without = F.transform(places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), without))


def match_athletes(people: DataFrame, stored: DataFrame) -> DataFrame:
    """``people`` (full_name, birth_year and any other columns) with each stored athlete they may be.

    An athlete is a distinct (full_name, birth_year) of ``stored``, known by the smallest participant_id.
    It matches when the birth years are equal (NULLs too) and the plain names are at most one character
    inserted, deleted or replaced apart. Adds stored_id, stored_name and edits (0 or 1), all NULL in the
    one row of a person who matches nobody. Repeated people stay repeated.
    """
    athletes = stored.where(F.col("full_name").isNotNull()).groupBy("full_name", "birth_year").agg(F.min("participant_id").alias("stored_id"))
    known = athletes.select("stored_id", F.col("full_name").alias("stored_name"), "birth_year", plain_name(F.col("full_name")).alias("_known"))
    people = people.withColumn("_plain", plain_name(F.col("full_name")))
    # Each spelling is looked up once, however many people share it.
    spellings = people.where(F.col("_plain").isNotNull()).select("_plain", "birth_year").distinct()
    pairs = null_safe_join(
        spellings.withColumn("_key", F.explode(_shortened(F.col("_plain")))),
        known.withColumn("_key", F.explode(_shortened(F.col("_known")))),
        ["_key", "birth_year"],
    ).withColumn("edits", F.levenshtein("_plain", "_known"))
    # Names one edit apart share exactly one key. Equal names share all of theirs and count by the whole name.
    found = pairs.where("edits = 1 OR (edits = 0 AND _key = _plain)").select("_plain", "birth_year", "stored_id", "stored_name", "edits")
    return null_safe_join(people, found, ["_plain", "birth_year"], "left").drop("_plain")
