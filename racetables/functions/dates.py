"""Event dates read from page file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_date(name: Column) -> Column:
    """Date from characters 1-4, 5-6 and 7-8 of a page name (year, month, day), else NULL."""
    head = F.substring(name, 1, 8)
    parsed = F.try_to_date(head, "yyyyMMdd")
    return F.when(head.rlike("^[0-9]{8}$") & (F.year(parsed) >= 1), parsed)


def date_label(date: Column) -> Column:
    """The dd.MM.yyyy label that protocol titles print for a date."""
    return F.date_format(date, "dd.MM.yyyy")
