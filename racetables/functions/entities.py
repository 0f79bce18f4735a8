"""HTML character references decoded with column expressions.

Decoded: the HTML 4 named entities (with their semicolon), decimal and hexadecimal numeric
references, and ``&amp`` without its semicolon. Anything else after ``&`` is left as text.
The name table is the HTML 4 list from Python's standard library.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F


# What the numbers 128 to 159 stand for in Windows-1252; five are undefined there and stay.
WINDOWS = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))


def _name_map() -> Column:
    names = sorted(name2codepoint)
    return F.create_map(*[x for name in names for x in (F.lit(name), F.lit(chr(name2codepoint[name])))])


def code_point_char(number: Column) -> Column:
    """The character of a Unicode code point; U+FFFD for NUL, surrogates or out of range.

    128 to 159 are read as Windows-1252, as browsers do: pages made with Windows tools write
    dashes and quotes that way."""
    valid = (number > 0) & (number <= 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    safe = F.when(valid, number).otherwise(F.lit(0xFFFD))
    windows = F.substr(F.lit(WINDOWS), (safe - 127).cast("int"), F.lit(1))
    return F.when(safe.between(128, 159), windows).otherwise(F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32"))


def _decode_piece(piece: Column, names: Column) -> Column:
    """Decode the reference at the start of a piece that followed an '&'."""
    dec = F.regexp_extract(piece, r"^#0*([0-9]+);?", 1)
    hexa = F.regexp_extract(piece, r"^#[xX]0*([0-9a-fA-F]+);?", 1)
    name = F.regexp_extract(piece, r"^([A-Za-z][A-Za-z0-9]*);", 1)
    named = F.try_element_at(names, name)
    return (
        F.when(dec != "", F.concat(code_point_char(F.when(F.length(dec) <= 8, dec.cast("bigint")).otherwise(0)), F.regexp_replace(piece, r"^#[0-9]+;?", "")))
        .when(hexa != "", F.concat(code_point_char(F.when(F.length(hexa) <= 7, F.conv(hexa, 16, 10).cast("bigint")).otherwise(0)),
                                   F.regexp_replace(piece, r"^#[xX][0-9a-fA-F]+;?", "")))
        .when(named.isNotNull(), F.concat(named, F.substr(piece, F.length(name) + 2)))
        .when(piece.startswith("amp"), F.concat(F.lit("&"), F.substring(piece, 4, 1 << 30)))
        .otherwise(F.concat(F.lit("&"), piece))
    )


def decode_entities(text: Column) -> Column:
    """Decode character references once; text without '&' passes through untouched."""
    names = _name_map()
    pieces = F.split(text, "&", -1)
    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    decoded = F.concat(
        F.element_at(pieces, 1),
        F.array_join(F.transform(rest, lambda p: _decode_piece(p, names)), ""),
    )
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)
