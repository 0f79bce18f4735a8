"""Take athletes who ask for it out of page files and result tables.

A request is a full_name and a birth_year. Names count ignoring case; requests without a name or year
ask for nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.charset import characters
from ..functions.patterns import WS
from ..session import new_work_dir

UPLOAD = ["page_name", "arrived_at"]
WORD = r"[\p{L}\p{N}_-]+"
# A year of birth as result lines print it: behind a number.
YEAR = rf"(?<=[0-9]){WS}+([0-9]{{4}})(?![0-9])"
BREAK = "[\r\n]"


def asked(requests: DataFrame) -> DataFrame:
    """Each request once: the name in lower case as ``asked_name``, and ``asked_year``."""
    named = requests.where("full_name IS NOT NULL AND birth_year IS NOT NULL")
    return named.select(F.lower("full_name").alias("asked_name"), F.col("birth_year").cast("int").alias("asked_year")).distinct()


def without_athletes(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` (full_name, birth_year and any other columns) but those of requested athletes."""
    same = (F.lower("full_name") == F.col("asked_name")) & (F.col("birth_year") == F.col("asked_year"))
    return rows.join(asked(requests), same, "left_anti")


def mask_names(content: bytes, names: list[tuple[int, str, int]]) -> tuple[bytes, int]:
    """Put * for every letter of ``names`` (number of the line, name, year of birth) where they stand in full
    and the year follows in that line. Returns the new bytes and the number of names masked."""
    # One character for each byte; the undefined one becomes a character that is no letter.
    lines = re.split(f"({BREAK})", content.decode("cp1251", "surrogateescape"))
    starts = [0]
    for part in lines:
        starts.append(starts[-1] + len(part))
    places = set()
    for number, name, year in names:
        line, start = lines[2 * number], starts[2 * number]
        years = [m.start() for m in re.finditer(rf"[0-9](?=\s+{year:04d}(?![0-9]))", line)]
        for found in re.finditer(rf"(?<![\w-])(?=({re.escape(name)})(?![\w-]))", line, re.IGNORECASE):
            if years and found.end(1) <= years[-1]:
                places.add((start + found.start(1), start + found.end(1)))
    text, masked = "".join(lines), bytearray(content)
    for start, end in places:
        for i in range(start, end):
            if text[i].isalpha():
                masked[i] = ord("*")
    return bytes(masked), len(places)


def masked_uploads(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Uploads of ``listing`` (page_name, arrived_at, content) that name a requested athlete, with the name masked.

    A name counts where it stands alone in a line, ignoring case, and the year of birth follows later in
    that line behind a number, so non-finishers count too. Returns page_name, arrived_at, places (names
    masked) and content, which keeps its length. Masking the result again finds nothing. Rows equal in
    page_name and arrived_at are copies, of which one is returned; uploads without content name nobody.
    """
    spark = listing.sparkSession
    lines = listing.select(*UPLOAD, F.posexplode(F.split(characters(F.col("content")), BREAK)).alias("number", "line"))
    lines = lines.where(F.col("line").rlike(YEAR)).withColumn("line", F.lower("line"))
    lines = lines.withColumn("year", F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(YEAR), F.lit(1)))))
    # A name standing alone starts with a whole word of the line, so lines and requests meet by word and year.
    words = lines.withColumn("word", F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(WORD), F.lit(0)))))
    wanted = asked(requests).withColumn("word", F.regexp_extract("asked_name", WORD, 0)).where("word != ''")
    match = (words["word"] == wanted["word"]) & (F.col("year").cast("int") == F.col("asked_year")) & F.contains("line", "asked_name")
    named = words.join(wanted, match).groupBy(*UPLOAD).agg(F.collect_set(F.struct("number", "asked_name", "asked_year")).alias("names"))
    # Written first: few uploads name anybody, and only their bytes are read again.
    path = new_work_dir(spark, "named-athletes")
    named.write.parquet(path)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [mask_names(content.as_py(), [tuple(n.values()) for n in names.as_py()]) for content, names in zip(batch["content"], batch["names"], strict=True)]
            masked, places = pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["page_name"], batch["arrived_at"], places, masked], names=[*UPLOAD, "places", "content"])

    pages = listing.select(*UPLOAD, "content").join(spark.read.parquet(path), UPLOAD).dropDuplicates(UPLOAD)
    return pages.mapInArrow(mask, "page_name string, arrived_at timestamp, places int, content binary").where("places > 0")
