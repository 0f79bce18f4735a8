"""Pages are rendered from known rows, and the queries must give those rows back."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from racetables import catalog
from racetables.functions.entities import decode_entities
from racetables.functions.text import clean_city
from racetables.operators import markup
from racetables.schemas import PAGE_LOG
from racetables.session import new_work_dir

from .conftest import data_dir

# Made up for the test: two events with courses and finishers, and a relay.
EVENTS = {
    "20240512_rez.htm": ("Кубок Весна", "12.05.2024", "Воронеж", [
        ("М21", 18, "7,4 км", 7.4, [("Иванов Иван", "Клуб Азимут", "КМС", 101, 1990, "00:45:10", "+00:00", 1), ("Петров Пётр", "Компас", None, 102, 1988, "00:47:15", "+02:05", 2)]),
        ("Ж12", 7, "1800 м", 1.8, [("Белова Анна", "Школа 18", "IIю", 201, 2012, "00:18:02", "+00:00", 1)]),
    ]),
    "20230820_prot.htm": ("Осенний лес", "20.08.2023", "Липецк", [
        ("М16", 12, "4.25 км", 4.25, [(f"Сидоров {n}", "Лицей", "I", 300 + i, 2007, f"00:3{i}:00", f"+0{i}:00", i + 1) for i, n in enumerate(("Олег", "Павел", "Роман"))]),
    ]),
    "20230821_est.htm": ("Эстафета", "21.08.2023", "Липецк", []),
}


def render(event):
    name, date, city, courses = event
    parts = [f"<html><!-- <h2>М99, 1 КП, 1 км</h2> --><body><H1>{name}<br>{date}, г. {city}</H1>"]
    for group, cp, length, _, rows in courses:
        lines = [f"{place:>4} {who:<20} {team:<18}  {grade or '':<5} {bib} {born} {time}   {gap}   {place}" for who, team, grade, bib, born, time, gap, place in rows]
        parts.append(f"<h2>{group}, {cp} КП, {length}</h2><pre>" + "\r\n".join([*lines, "   9 Орлов Денис   Компас   II  104 1999 сошел"]) + "</pre>")
    return "".join(parts).encode("cp1251")


@pytest.fixture(scope="module")
def folder(spark):
    day, path = datetime.datetime(2024, 6, 1), new_work_dir(spark, "rendered")
    rows = [(name, day, bytearray(render(event))) for name, event in EVENTS.items()]
    rows += [rows[0], (rows[0][0], day - datetime.timedelta(days=9), bytearray(b"old")), ("20240230_x.htm", day, rows[0][2]), ("20240601_bad.htm", day, bytearray(b"<h1>\x98</h1>"))]
    spark.createDataFrame(rows, "page_name string, arrived_at timestamp, content binary").write.parquet(f"{path}/protocol_pages.parquet")
    spark.createDataFrame([(1, "20230820_prot.htm", day.date()), (2, None, day.date())], PAGE_LOG).write.parquet(f"{path}/page_log.parquet")
    return path


def finishers():
    return {(page, group, *row) for page, (_, _, _, courses) in EVENTS.items() for group, _, _, _, rows in courses for row in rows}


def test_events_courses_and_results_come_back(spark, folder):
    events = {(r.page_name, r.event_name, r.event_date.strftime("%d.%m.%Y"), r.city) for r in catalog.extract_events(spark, folder).collect()}
    assert events == {(page, name, date, city) for page, (name, date, city, courses) in EVENTS.items() if courses}
    courses = {(r.page_name, r.group_name, r.cp, round(r.length_km, 2)) for r in catalog.extract_distances(spark, folder).collect()}
    assert courses == {(page, g, cp, km) for page, event in EVENTS.items() for g, cp, _, km, _ in event[3]}
    results = catalog.extract_results(spark, folder).select(
        "page_name", "group_name", "full_name", "team", "qualification", "bib_number", "birth_year", "result_time", "time_gap", "finish_position"
    ).collect()
    assert len(results) == len(finishers()) and {tuple(r) for r in results} == finishers()


def test_page_reports(spark, folder):
    assert {(r.page_name, r.reason) for r in catalog.quarantine_pages(spark, folder).collect()} == {("20240230_x.htm", "bad_date"), ("20240601_bad.htm", "bad_encoding")}
    relay = {r.page_name for r in catalog.drop_relay_pages(spark, folder).collect() if r.is_relay}
    assert relay == {"20230821_est.htm"}
    counts = {r.page_name: (r.events, r.courses, r.results) for r in catalog.page_extract_counts(spark, folder).collect() if not r.is_relay}
    assert counts == {page: (1, len(e[3]), sum(len(c[4]) for c in e[3])) for page, e in EVENTS.items() if e[3]}
    winners = {(r.full_name, r.event_name) for r in catalog.group_winners(spark, folder).select("full_name", "event_name").collect()}
    assert winners == {("Иванов Иван", "Кубок Весна"), ("Белова Анна", "Кубок Весна"), ("Сидоров Олег", "Осенний лес")}
    left = catalog.unparsed_lines(spark, folder).where("page_name < '202402'").collect()
    assert len(left) == 1 and "сошел" in left[0].line


@pytest.mark.parametrize("text,expected", [
    ("&#000000171;a&#187;", "«a»"), ("1&#150;2", "1–2"), ("&#x0000000AB;", "«"), ("&#99999999999;", "�"), ("&laquo;b &amp c", "«b & c"), ("a & b &nosuch; &#;", "a & b &nosuch; &#;"),
])
def test_references(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(decode_entities(F.col("t"))).first()[0] == expected


def test_long_runs_of_blanks_and_broken_markup(spark):
    blanks = " " * 100_000
    cities = spark.createDataFrame([(f"{blanks}- воронеж{blanks}-",), (blanks,), (f"нижний{blanks}новгород",)], "c string")
    assert [r[0] for r in cities.select(clean_city(F.col("c"))).collect()] == ["Воронеж", None, "Нижний Новгород"]
    pages = ["<h2>a<h2>b</h2><pre>c</pre>", "<pre>a<h2>b</h2></pre><pre>c</pre>", f"<h1>x{blanks}</h1>"]
    found = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, p string").select("i", markup.elements(F.col("p")).alias("e")).orderBy("i").collect()
    assert [[x.tag for x in r.e] for r in found] == [["h2", "h2", "pre"], ["pre", "h2", "pre"], ["h1"]]


# Made up for the test: what a page holds, and what its headings, blocks and lines must be.
MARKUP = """<h1> Кубок<br>Весна </h1><h2>М21 <b>элита</b>, 18 КП, 7,4 км</h2><!-- <pre>no</pre> --><h2 class=x>
 Ж12, 7 КП, 1800 метров</h2><PRE>one\r\ntwo <h2>Ж14</h2>\n\nfour &amp; five\n</PRE><p>x</p><pre>six</pre><h2>Open</h2>"""


def test_headings_blocks_and_lines_of_a_page(spark):
    folder, day = new_work_dir(spark, "markup"), datetime.datetime(2024, 6, 1)
    pages = {"20240101_a.htm": MARKUP, "20240102_b.htm": "<p>nothing</p>", "20240103_c.htm": "<h1></h1>", "20240104_d.htm": "<h2>a, b<pre>1</pre>"}
    rows = [(name, day, bytearray(text.encode("cp1251"))) for name, text in pages.items()] + [("20240105_e.htm", day, bytearray(b"\x98<h1>"))]
    spark.createDataFrame(rows, "page_name string, arrived_at timestamp, content binary").write.parquet(f"{folder}/protocol_pages.parquet")

    def found(query, *columns):
        return sorted(tuple(r) for r in query(spark, folder).where("page_name <> '20240105_e.htm'").select("page_name", *columns).collect())

    a, d = "20240101_a.htm", "20240104_d.htm"
    assert found(catalog.page_headings, "heading_no", "heading") == [
        (a, 0, "М21 элита, 18 КП, 7,4 км"), (a, 1, "\n Ж12, 7 КП, 1800 метров"), (a, 2, "Ж14"), (a, 3, "Open"), (d, 0, "a, b"),
    ]
    assert found(catalog.group_labels, "heading_no", "group_name") == [(a, 0, "М21элита"), (a, 1, "Ж12"), (a, 2, "Ж14"), (a, 3, "Open"), (d, 0, "a")]
    assert found(catalog.pair_headings_with_blocks, "heading_no", "block_no") == [(a, 0, 0), (a, 1, 0), (a, 2, 1), (a, 3, None), (d, 0, 0)]
    lines = ["one", "two Ж14", "", "four & five"]
    assert found(catalog.block_lines, "heading_no", "line_no", "line") == [
        *((a, h, i, line) for h in (0, 1) for i, line in enumerate(lines)), (a, 2, 0, "six"), (d, 0, 0, "1"),
    ]
    assert found(catalog.pages_with_tag, "has_h1", "has_h2") == [(a, True, True), ("20240102_b.htm", False, False), ("20240103_c.htm", True, False), (d, False, True)]
    courses = catalog.parse_course_headings(spark, folder).where(f"page_name = '{a}'").collect()
    assert [(r.group_name, r.cp, round(r.length_km, 2)) for r in courses] == [("М21 элита", 18, 7.4)]
    texts = {r.page_name: r.html for r in catalog.decode_pages(spark, folder).collect()}
    assert {name: text for name, text in texts.items() if text is not None} == pages


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_page_is_either_rejected_or_counted(spark, scale):
    data = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    pages = {r.page_name for r in spark.read.parquet(f"{data}/protocol_pages.parquet").select("page_name").distinct().collect()}
    rejected = {r.page_name for r in catalog.quarantine_pages(spark, data).collect()}
    counted = {r.page_name: r.results for r in catalog.page_extract_counts(spark, data).collect()}
    assert not rejected & counted.keys() and rejected | counted.keys() == pages
    assert sum(counted.values()) == catalog.extract_results(spark, data).count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_and_leftover_lines_match_the_extracted_rows(spark, scale):
    folder = data_dir(scale)
    counts = catalog.page_extract_counts(spark, folder)
    for name, query in (("events", catalog.extract_events), ("courses", catalog.extract_distances), ("results", catalog.extract_results)):
        expected = {r["page_name"]: r["count"] for r in query(spark, folder).groupBy("page_name").count().collect()}
        assert {r["page_name"]: r[name] for r in counts.where(f"{name} > 0").collect()} == expected
    key = ["page_name", "heading_no", "line_no"]
    lines = catalog.block_lines(spark, folder).where(r"line rlike '[^\\t-\\r\\x1c-\\x1f\\x85\\p{Z}]'").select(key)
    left = lines.exceptAll(catalog.parse_result_lines(spark, folder).select(key))
    found = catalog.unparsed_lines(spark, folder).select(key)
    assert found.exceptAll(left).isEmpty() and left.exceptAll(found).isEmpty()
