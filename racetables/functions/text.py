"""Text cleaning rules for event names, places and bounded warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patterns import RU, WS

# White space and hyphens, as the inside of a character class.
EDGE = r"\-\t-\r\x1c-\x1f\x85\p{Z}"


def trim_ws(col: Column) -> Column:
    """Strip Unicode white space (no-break space included) from both ends."""
    return F.regexp_replace(col, rf"^{WS}+|(?<!{WS}){WS}+$", "")


def clean_text(col: Column) -> Column:
    """Remove symbols from free text and normalise its spacing.

    In order: NULL becomes ''; runs of LF, CR and tab become one space; every character
    except letters, digits, underscore, white space, hyphen, full stop and comma is
    deleted; runs of spaces collapse; white space is trimmed. Idempotent.
    """
    text = F.coalesce(col, F.lit(""))
    text = F.regexp_replace(text, r"[\n\r\t]+", " ")
    text = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}_\-.,\t-\r\x1c-\x1f\x85\p{{Z}}]", "")
    text = F.regexp_replace(text, " +", " ")
    return trim_ws(text)


def clean_city(col: Column) -> Column:
    """Normalise a Russian place name to capitalised words, or NULL.

    Empty gives NULL; white space and hyphens are stripped from both ends; white-space runs
    collapse; everything but Russian letters, hyphen and white space is deleted; each word is
    capitalised with the rest lower case; a standalone И becomes и; under three characters
    gives NULL.
    """
    city = F.regexp_replace(col, rf"^[{EDGE}]+|(?<![{EDGE}])[{EDGE}]+$", "")
    city = F.regexp_replace(city, rf"{WS}+", " ")
    city = F.regexp_replace(city, rf"[^{RU}\-\t-\r\x1c-\x1f\x85\p{{Z}}]", "")
    city = trim_ws(city)
    # Deleting symbols can leave new white-space runs; words are rejoined by one space.
    city = F.regexp_replace(city, rf"{WS}+", " ")
    city = F.initcap(city)
    city = F.regexp_replace(city, rf"(?<![{RU}])И(?![{RU}])", "и")
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("string")).when(
        F.length(city) >= 3, city
    )


def truncate(col: Column, width: int) -> Column:
    """Cut a string to its first ``width`` characters (code points); NULL stays NULL."""
    return F.substring(col, 1, width)
