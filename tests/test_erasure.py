"""Erased athletes: masked pages must equal a plain search of every line, and later loads find nobody."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from racetables import catalog
from racetables.plans.erasure import cleaned_listing
from racetables.operators.erasure import masked_uploads
from racetables.schemas import PAGE_FILE_SCHEMA
from racetables.sources.tables import read_table

from .conftest import data_dir

DAY = datetime.datetime(2024, 6, 1)
REQUEST = "full_name string, birth_year int"


def stands(line, at, name, year):
    """Whether ``name`` stands at ``at`` with its year of birth later in the line."""
    end = at + len(name)
    beside = line[max(at - 1, 0) : at] + line[end : end + 1]
    return line[at:end].lower() == name.lower() and not re.search(r"[\w-]", beside) and re.search(rf"\d\s+{year}(?!\d)", line[end:])


def plainly_masked(content, requests):
    text, out, places = "".join(bytes([b]).decode("cp1251", "replace") for b in content), bytearray(content), 0
    for line in re.finditer(r"[^\r\n]+", text):
        for name, year in requests:
            for at in range(len(line[0])) if name.lower() in line[0].lower() else ():
                if stands(line[0], at, name, year):
                    places += 1
                    for i in range(line.start() + at, line.start() + at + len(name)):
                        out[i] = ord("*") if text[i].isalpha() else out[i]
    return (places, bytes(out)) if places else None


def check(listing, requests):
    found = masked_uploads(listing, requests)
    wanted = [r for r in map(tuple, requests.collect()) if None not in r]
    uploads = {(r.page_name, r.arrived_at): bytes(r.content) for r in listing.collect() if r.content is not None}
    expected = {upload: masked for upload, content in uploads.items() if (masked := plainly_masked(content, wanted))}
    rows = found.collect()
    assert {(r.page_name, r.arrived_at): (r.places, bytes(r.content)) for r in rows} == expected and len(rows) == len(expected)
    assert masked_uploads(cleaned_listing(listing, found), requests).isEmpty()
    return expected


def test_names_in_odd_lines(spark):
    # Made up for the test: names beside letters, hyphens and each other, years missing or in other lines.
    lines = [
        "1 Орлов Иван Клуб 7 1990 00:10:00", "ОРЛОВ ИВАН\x0b7\x0b1990", "Орлов Иван 1990", "Орлов Иван 7 19901", "7 1990 Орлов Иван",
        "Орлов-Орлов Иван 7 1990", "Орлов Иван-Пётр 7 1990", "хОрлов Иван_ 7 1990", "Орлов Иван Орлов Иван Орлов 7 1990 8 1991", "<b>орлов иван</b>&nbsp;7\xa01990",
        "Орлов  Иван 7 1990", "Ан Ан Ан 5 2001", "Орлов Иван", "7 1990", "(Орлов Иван) сошел 7  1990 2001", "",
    ]
    data = [line.encode("cp1251") for line in lines]
    pages = [b"\r\n".join(data), b"\r".join(data[::-1]), b"\x98 " + data[0] + b"\n\x98", b"", b"\r\n\n", None, *data]
    rows = [(f"page{i}", DAY, None if p is None else bytearray(p)) for i, p in enumerate(pages)]
    listing = spark.createDataFrame([*rows, rows[0], ("page0", DAY + datetime.timedelta(1), bytearray(data[1]))], PAGE_FILE_SCHEMA)
    asked = [("Орлов Иван", 1990), ("Орлов Иван Орлов", 1991), ("Иван Орлов", 1990), ("ан ан", 2001), ("", 1990), (None, 1990), ("Орлов Иван", None), ("(", 1990)]
    expected = check(listing, spark.createDataFrame([a for a in asked if a[0] not in ("", "(")], REQUEST))
    assert expected["page17", DAY] == (2, b"** ** ** 5 2001")
    assert len(expected) == 10  # four pages of several lines, and lines 0, 1, 8, 9, 11 and 14 alone
    assert masked_uploads(listing, spark.createDataFrame([a for a in asked if a[0] in ("", "(", None)], REQUEST)).isEmpty()
    assert masked_uploads(listing.limit(0), spark.createDataFrame(asked, REQUEST)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_pages(spark, scale):
    folder = data_dir(scale)
    requests = catalog.extract_results(spark, folder).groupBy("birth_year").agg(F.min("full_name").alias("full_name")).select("full_name", "birth_year")
    assert check(read_table(spark, folder, "protocol_pages"), spark.createDataFrame(requests.collect(), REQUEST))
