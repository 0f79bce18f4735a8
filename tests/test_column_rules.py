"""Edge cases of the text, date, number and line rules."""

import pytest
from pyspark.sql import functions as F

from racetables.functions.dates import date_label, page_date
from racetables.functions.entities import decode_entities
from racetables.functions.numbers import finish_place, length_km
from racetables.functions.text import clean_city, clean_text
from racetables.operators import extract
from racetables.operators.markup import split_lines


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).head()["r"]


@pytest.mark.parametrize("text,expected", [
    ("Кубок «Весна» № 2!", "Кубок Весна 2"),
    ("a\t\nb_c, d.", "a b_c, d."),
    (None, ""),
    ("  Кубок Весна,  ", "Кубок Весна,"),
    ("x² ½", "x² ½"),
])
def test_clean_text(spark, text, expected):
    assert one(spark, clean_text, text) == expected


def test_clean_text_is_idempotent(spark):
    text = "  «Тест»  — 1,5 км!! \t\n Ёлка "
    once = one(spark, clean_text, text)
    assert one(spark, clean_text, once) == once


@pytest.mark.parametrize("city,expected", [
    ("- старый   ОСКОЛ -", "Старый Оскол"),
    ("Ростов-на-Дону", "Ростов-на-дону"),
    ("лес И поле", "Лес и Поле"),
    ("Ош", None),
    ("Paris", None),
    ("", None),
    (None, None),
    ("Лес 1 Поле", "Лес Поле"),
    ("и-лес", "и-лес"),
])
def test_clean_city(spark, city, expected):
    assert one(spark, clean_city, city) == expected


@pytest.mark.parametrize("title,expected", [
    ("г. Липецк, г.Воронеж", "Воронеж"),
    ("г. Нижний Новгород", "Нижний"),
    ("Кубок города г. Воронеж", "Орода"),
    ("12.05.2024 г. Протокол результатов", "Протокол"),
    ("Кубок области", None),
])
def test_event_city(spark, title, expected):
    assert one(spark, extract.event_city, title) == expected


@pytest.mark.parametrize("title,expected", [
    ("Кубок, 12.05.2024, финал", "Кубок,"),
    ("12.05.2024 Кубок", ""),
    ("Кубок 13.05.2024", "Кубок 13.05.2024"),
])
def test_event_name(spark, title, expected):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(extract.event_name(F.col("t"), F.lit("12.05.2024"))).head()[0] == expected


@pytest.mark.parametrize("name,expected", [
    ("20240512_rez.htm", "2024-05-12"),
    ("20230230.htm", None),
    ("index.htm", None),
    ("00000101.htm", None),
    ("rez_20240512.htm", None),
])
def test_page_date(spark, name, expected):
    got = one(spark, page_date, name)
    assert (str(got) if got else None) == expected


def test_date_label(spark):
    assert one(spark, lambda c: date_label(page_date(c)), "20230520_x.htm") == "20.05.2023"


@pytest.mark.parametrize("heading,expected", [
    ("М21,18КП,7.4км", ("М21", 18, 7.4)),
    ("Ж12, 7 КП, 2675 м", ("Ж12", 7, 2.67)),
    ("Ж12, 7 КП, 2345 м", ("Ж12", 7, 2.35)),
    ("Ж12, 7 КП, 2125 метров", ("Ж12", 7, 2.12)),
    ("М21, элита, 18 КП, 7,4 км", ("М21, элита", 18, 7.4)),
    ("М21, 18 кп, 7 км", None),
    ("\nМ21, 18 КП, 7 км", None),
    (" Ж35 длинное название группы, 9 КП, 3 км", (" Ж35 длинное названи", 9, 3.0)),
])
def test_course_heading(spark, heading, expected):
    df = spark.createDataFrame([("20240512_a.htm", None, 0, heading)], "page_name string, event_date date, heading_no int, heading string")
    match = df.select(extract.course_match(F.col("heading"))).head()[0]
    if expected is None:
        assert not match
        return
    f = extract.course_fields(F.col("heading"))
    row = df.select(F.substring(f["group_name"], 1, 20), f["cp_text"].cast("int"),
                    length_km(f["length_text"], f["unit"])).head()
    assert (row[0], row[1], round(row[2], 2)) == expected


def test_bad_length_rejects(spark):
    df = spark.createDataFrame([("М21, 18 КП, 1.2.3 км",), ("М21, 18 КП, 12. км",), ("М21, 18 КП, , км",)], "h string")
    assert [r[0] for r in df.select(extract.bad_length(F.col("h"))).collect()] == [True, False, True]


@pytest.mark.parametrize("text,unit,expected", [
    ("5,1", "км", 5.1), ("3675", "м", 3.67), ("3125", "м", 3.12), ("1.2.3", "км", None), (",", "км", None),
])
def test_lengths(spark, text, unit, expected):
    df = spark.createDataFrame([(text, unit)], "t string, u string")
    got = df.select(length_km(F.col("t"), F.col("u"))).head()[0]
    assert (round(got, 2) if got is not None else None) == expected


def test_finish_place(spark):
    df = spark.createDataFrame([("= 2",), ("3",), ("=12",)], "p string")
    assert [r[0] for r in df.select(finish_place(F.col("p"))).collect()] == [2, 3, 12]


LINES = [
    ("1 Иванов Иван          101 1990 00:45:10 +00:00 1", ("", None, 1)),
    ("1 Иванов Иван      II  101 1990 00:45:10 +00:00 1", ("II", None, 1)),
    ("1 Иванов Иван      II 101 1990 00:45:10 +00:00 1", ("", "II", 1)),
    ("1 Иванов Иван  Клуб  1ю  101 1990 00:45:10 +00:00 1", ("Клуб  1ю", None, 1)),
    ("1 Иванов Иван Ильич  Клуб  I  101 1990 00:45:10 +00:00 1", ("Ильич  Клуб", "I", 1)),
    ("1 ИВАНОВ иван  Клуб  I  101 1990 00:45:10 +00:00 =3 лично", ("Клуб", "I", 3)),
    ("1 Иванов Иван  Клуб  I  101 1990 01:47:13 +01:02:03 9", None),
    ("1 Иванов Иван  Клуб  I  101 1990 00:45:10 1", None),
    ("1 Иванов Иван  Клуб  I  101 1990 00:45:10 +00:00 в/к", None),
    ("1 Smith John  Club  I  101 1990 00:45:10 +00:00 1", None),
]


@pytest.mark.parametrize("line,expected", LINES)
def test_result_line(spark, line, expected):
    df = spark.createDataFrame([("p", 0, 0, "М21", line)], "page_name string, heading_no int, line_no int, group_name string, line string")
    rows = extract.parse_lines(df).collect()
    if expected is None:
        assert rows == []
    else:
        assert [(r["team"], r["qualification"], r["finish_position"]) for r in rows] == [expected]


@pytest.mark.parametrize("text,expected", [
    ("a\r\nb\nc", ["a", "b", "c"]), ("a\n", ["a"]), ("\n", [""]), ("", []), ("a b\x0bc\x1cd", ["a", "b", "c", "d"]),
    ("\nx\n\n", ["", "x", ""]),
])
def test_split_lines(spark, text, expected):
    assert one(spark, split_lines, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("&laquo;Весна&raquo;", "«Весна»"), ("&#171;x&#xBB;", "«x»"), ("a &amp b", "a & b"), ("a &amp; b", "a & b"),
    ("&unknown; &", "&unknown; &"), ("&nbsp;", " "), ("&amp;lt;", "&lt;"),
])
def test_entities(spark, text, expected):
    assert one(spark, decode_entities, text) == expected
