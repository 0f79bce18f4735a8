"""Result blocks whose columns stand in another order, width or number than usual.

Such a block names its columns in a line of titles set apart by two or more blanks, and each value starts
below its title. The titles are all that must be known: where a column starts and how wide it is, is read
from the block itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import extract
from .plan import computed_once

#: Column titles of result blocks and the fields they stand for.
TITLES = {
    "position_number": "№п/п", "full_name": "Фамилия, имя", "qualification": "Квал", "bib_number": "Номер",
    "birth_year": "ГР", "result_time": "Результат", "time_gap": "Отставание", "finish_position": "Место",
    "team": "Коллектив",
}

# A title, whose words are one blank apart, and the blanks up to the next one.
TITLE = r"\S+(?: \S+)* *"


def _titles(line: Column) -> Column:
    """The titles in a line, each with the place it starts at (from 1) and its column's width."""
    pieces = F.regexp_extract_all(line, F.lit(TITLE), F.lit(0))
    indent = F.length(line) - F.length(F.ltrim(line))
    return F.transform(pieces, lambda piece, i: F.struct(
        F.rtrim(piece).alias("title"),
        (indent + F.length(F.array_join(F.slice(pieces, 1, i), "")) + 1).alias("start"),
        # The last column takes the rest of the line.
        F.when(i < F.size(pieces) - 1, F.length(piece)).otherwise(1 << 30).alias("width"),
    ))


def _column(found: Column, title: str) -> Column:
    """Where the column of a title lies, or NULL."""
    return F.try_element_at(F.filter(found, lambda t: t["title"] == title), F.lit(1))


def _value(line: Column, column: Column) -> Column:
    """What a line holds in a column: NULL when blank or when there is no such column."""
    return F.nullif(F.rtrim(F.substr(line, column["start"], column["width"])), F.lit(""))


def read_blocks(blocks: DataFrame, titles: dict[str, str] = TITLES) -> DataFrame:
    """Result rows of ``blocks``, which hold an array ``lines`` and any other columns, which are kept.

    A block that names its columns apart is read by its titles: a row is a line with a name and, if there
    is a column of times, a time. All other blocks are read as lines in the usual layout. Adds row_no (from
    1 in each block) and the fields of ``parse_lines``. A blank team is '', other blanks and fields without a
    column are NULL. Blocks without lines give no rows.
    """
    name = F.lit(titles["full_name"])
    header = F.filter("lines", lambda l: l.contains(name) & F.exists(_titles(l), lambda t: t["title"] == name))
    found = computed_once(blocks, _header=F.try_element_at(header, F.lit(1)))
    found = computed_once(found, _titles=_titles(F.col("_header")))
    found = computed_once(found, _at=F.struct(*[_column(F.col("_titles"), title).alias(field) for field, title in titles.items()]))
    at = F.col("_at")

    def by_titles(line: Column) -> Column:
        value = {field: _value(line, at[field]) for field in titles}
        value["team"] = F.when(at["team"].isNotNull(), F.coalesce(value["team"], F.lit("")))
        timed = at["result_time"].isNull() | F.coalesce(value["result_time"].rlike("^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit(False))
        return F.when(value["full_name"].isNotNull() & timed, F.array(*[value[field] for field in TITLES]))

    below = F.slice("lines", F.array_position("lines", F.col("_header")).cast("int") + 1, F.size("lines"))
    rows = F.when(F.col("_header").isNull(), F.transform("lines", extract.printed_fields)).otherwise(F.transform(below, by_titles))
    kept = [c for c in blocks.columns if c != "lines"]
    numbered = found.select(*kept, F.posexplode(F.filter(rows, lambda r: r.isNotNull())).alias("_row", "_printed"))
    return numbered.select(*kept, (F.col("_row") + 1).alias("row_no"), *extract.typed_fields("_printed"))
