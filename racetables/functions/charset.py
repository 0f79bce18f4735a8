"""Windows-1251 decoding as a column expression.

Spark accepts only a few charset names in ``decode`` without a legacy switch, so pages are
decoded as ISO-8859-1 (one character per byte) and the upper half is translated to the
Windows-1251 characters. The translation table comes from Python's own codec, so it is
exact on every defined byte. Byte 0x98 is the one undefined byte in that code page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED_BYTE = 0x98


def _upper_half() -> tuple[str, str]:
    source, target = [], []
    for byte in range(0x80, 0x100):
        if byte == UNDEFINED_BYTE:
            continue
        source.append(chr(byte))
        target.append(bytes([byte]).decode("cp1251"))
    return "".join(source), "".join(target)


_SOURCE, _TARGET = _upper_half()


def has_undefined_byte(content: Column) -> Column:
    """True when the bytes hold 0x98, which Windows-1251 leaves undefined."""
    return F.instr(F.decode(content, "ISO-8859-1"), chr(UNDEFINED_BYTE)) > 0


def characters(content: Column) -> Column:
    """One character for each byte, in Windows-1251; the undefined byte becomes a control character."""
    return F.translate(F.decode(content, "ISO-8859-1"), _SOURCE, _TARGET)


def decode_cp1251(content: Column) -> Column:
    """Bytes decoded as Windows-1251; NULL when they hold the undefined byte 0x98."""
    latin = F.decode(content, "ISO-8859-1")
    return F.when(F.instr(latin, chr(UNDEFINED_BYTE)) == 0, F.translate(latin, _SOURCE, _TARGET))
