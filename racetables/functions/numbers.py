"""Numbers printed in protocols: course lengths and finish places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_value(text: Column) -> Column:
    """A printed length run (digits, points, commas) as a double, NULL when it is no number.

    Commas become points; a number needs a digit and at most one point.
    """
    dotted = F.translate(text, ",", ".")
    valid = dotted.rlike(r"^[0-9]*\.?[0-9]*$") & dotted.rlike("[0-9]")
    return F.when(valid, dotted.try_cast("double"))


def length_km(text: Column, unit: Column) -> Column:
    """Kilometres with two decimals, as float: metres divided by 1000, rounded half-even
    on the exact binary value of the double."""
    value = length_value(text)
    km = F.when(unit == "м", value / F.lit(1000.0)).otherwise(value)
    return F.call_function("format_number", km, F.lit("0.00")).cast("double").cast("float")


def finish_place(text: Column) -> Column:
    """Integer value of a printed place such as ``= 2`` or ``3``."""
    return F.regexp_extract(text, "([0-9]+)", 1).try_cast("int")
