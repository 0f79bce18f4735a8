"""Extraction rules: page markup to raw events, courses and results.

Every rule is a column expression over one page or one line, so a whole corpus is
extracted in a single pass with no shuffle. Pages that would fail extraction are set
aside with a reason instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_label, page_date
from ..functions.numbers import finish_place, length_km, length_value
from ..functions.patterns import RU, WS
from ..functions.text import clean_city, clean_text, truncate
from ..schemas import CITY_WIDTH, EVENT_NAME_WIDTH, GROUP_NAME_WIDTH, QUALIFICATION_WIDTH
from ..functions.charset import decode_cp1251, has_undefined_byte
from ..sources.pages import latest_pages
from . import markup
from .plan import computed_once

# Course heading: group name (greedy, no LF), controls followed by КП, then a length run
# of digits, points and commas in км or м. Case-sensitive, anchored at the start only.
COURSE = rf"(?d)^(.+),{WS}*([0-9]+){WS}*КП,{WS}*([0-9.,]+){WS}*(км|м)"

# Result line: row, two-word name, team (shortest), optional qualification, bib, birth
# year, time, gap, place with optional tie mark, then an ignored note.
RESULT = (
    rf"(?s)^{WS}*([0-9]+){WS}+"
    rf"([{RU}][{RU}\-]+{WS}[{RU}][{RU}\-]+){WS}+"
    rf"(.*?){WS}{{2,}}"
    rf"([А-Яа-яA-Za-z]+)?{WS}*"
    rf"([0-9]+){WS}+"
    rf"([0-9]{{4}}){WS}+"
    rf"([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}){WS}+"
    rf"(\+[0-9]{{2}}:[0-9]{{2}}){WS}+"
    rf"(={WS}*[0-9]+|[0-9]+){WS}*(.*)"
)
# The fixed-format tail every result line must contain (last bib digit, birth year, time,
# gap, place). Finding it is linear, so lines that cannot match (non-finishers, hour-long
# gaps, notes in the place column) are dropped before the full pattern, whose lazy team
# would otherwise retry every split of the line before failing.
RESULT_TAIL = (
    rf"[0-9]{WS}+[0-9]{{4}}{WS}+[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}{WS}+\+[0-9]{{2}}:[0-9]{{2}}{WS}+(?:={WS}*)?[0-9]"
)
# One replacement pulls all fields out with a single match; the team goes last so that a
# separator inside it cannot shift the other fields.
_SEP = "\x00"
_FIELDS = _SEP.join(["$1", "$2", "$4", "$5", "$6", "$7", "$8", "$9", "$3"])

# Title word that marks a relay protocol, compared with the lower-cased event name.
RELAY_WORD = "эстафета"

# City candidate: г, optional full stop, optional white space, then a Russian letter and the
# longest run of Russian letters, hyphens or white space followed by white space, the end,
# or one of , . < ).
CITY = rf"(?d)[гГ]\.?{WS}*([{RU}][{RU}\-\t-\r\x1c-\x1f\x85\p{{Z}}]+)(?={WS}|$|,|\.|<|\))"


# ---------------------------------------------------------------- column rules

def event_name(title: Column, label: Column) -> Column:
    """Title text before the first literal date label (all of it without one), cleaned."""
    before = F.when(F.instr(title, label) > 0, F.split_part(title, label, F.lit(1))).otherwise(title)
    return clean_text(before)


def event_city(title: Column) -> Column:
    """First word of the last city candidate in the title that cleans to a valid name."""
    cleaned = F.filter(F.transform(F.regexp_extract_all(title, F.lit(CITY), 1), clean_city), lambda c: c.isNotNull())
    last = F.try_element_at(cleaned, F.lit(-1))
    return F.substring_index(last, " ", 1)


def is_relay(name: Column) -> Column:
    return F.coalesce(F.lower(name).contains(RELAY_WORD), F.lit(False))


def course_match(heading: Column) -> Column:
    return F.coalesce(heading.rlike(COURSE), F.lit(False))


def course_fields(heading: Column) -> dict[str, Column]:
    """Group name, controls, length run and unit of a course heading (no check of a match)."""
    return {
        "group_name": F.regexp_extract(heading, COURSE, 1),
        "cp_text": F.regexp_extract(heading, COURSE, 2),
        "length_text": F.regexp_extract(heading, COURSE, 3),
        "unit": F.regexp_extract(heading, COURSE, 4),
    }


def bad_length(heading: Column) -> Column:
    """True for a course heading whose length run is no number (such as 1.2.3)."""
    f = course_fields(heading)
    return course_match(heading) & length_value(f["length_text"]).isNull()


def course_key(heading: Column) -> dict[str, Column]:
    """Group name (cut to its width), controls and kilometres of a course heading."""
    f = course_fields(heading)
    return {
        "group_name": truncate(f["group_name"], GROUP_NAME_WIDTH),
        "cp": f["cp_text"].try_cast("int"),
        "length_km": length_km(f["length_text"], f["unit"]),
    }


def is_result(line: Column) -> Column:
    """True for a line that reads as a result row."""
    return F.coalesce(line.rlike(RESULT_TAIL) & line.rlike(RESULT), F.lit(False))


# ---------------------------------------------------------------- page tables

def page_texts(listing: DataFrame) -> DataFrame:
    """Latest version of every page, decoded: page_name, arrived_at, html, bad_encoding."""
    return decoded(latest_pages(listing))


def decoded(latest: DataFrame) -> DataFrame:
    """Pages already reduced to one row per name, decoded."""
    return latest.select(
        "page_name",
        "arrived_at",
        decode_cp1251(F.col("content")).alias("html"),
        has_undefined_byte(F.col("content")).alias("bad_encoding"),
    )


def page_facts(texts: DataFrame) -> DataFrame:
    """Per page: markup elements and every page-level fact the extraction needs.

    Columns: page_name, arrived_at, bad_encoding, event_date, elements, date_label, title,
    has_h1, has_h2, event_name (cleaned, uncut), relay, reason (NULL when accepted). The
    parse and the facts are each computed once per page, however many consumers use them.
    """
    base = computed_once(
        texts.select("page_name", "arrived_at", "bad_encoding", "html"),
        elements=F.when(~F.col("bad_encoding"), markup.elements(F.col("html"))),
        event_date=page_date(F.col("page_name")),
    ).drop("html")
    e = F.col("elements")
    label = date_label(F.col("event_date"))
    title = markup.title_of(e)
    has_h1 = F.coalesce(F.exists(e, lambda x: x["tag"] == "h1"), F.lit(False))
    name = F.when(has_h1 & F.col("event_date").isNotNull(), event_name(title, label))
    relay = is_relay(name)
    any_bad_length = F.exists(
        F.filter(e, lambda x: x["tag"] == "h2"), lambda x: bad_length(markup.joined_text(x["nodes"]))
    )
    reason = (
        F.when(F.col("bad_encoding"), F.lit("bad_encoding"))
        .when(F.col("event_date").isNull(), F.lit("bad_date"))
        .when(~relay & F.coalesce(any_bad_length, F.lit(False)), F.lit("bad_number"))
    )
    return computed_once(
        base,
        date_label=label,
        title=title,
        has_h1=has_h1,
        has_h2=F.coalesce(F.exists(e, lambda x: x["tag"] == "h2"), F.lit(False)),
        event_name=name,
        relay=relay,
        reason=reason,
    )


def accepted(facts: DataFrame) -> DataFrame:
    """Pages not rejected."""
    return facts.where(F.col("reason").isNull())


def extractable(facts: DataFrame) -> DataFrame:
    """Pages whose events, courses and results are extracted: accepted and not relay."""
    return facts.where(F.col("reason").isNull() & ~F.col("relay"))


def quarantine(facts: DataFrame) -> DataFrame:
    """Rejected pages with the first applicable reason."""
    return facts.where(F.col("reason").isNotNull()).select("page_name", "arrived_at", "reason")


# ---------------------------------------------------------------- record tables

def events(facts: DataFrame) -> DataFrame:
    """At most one raw event per extractable page that has an h1."""
    pages = extractable(facts).where("has_h1")
    return pages.select(
        "page_name",
        truncate(F.col("event_name"), EVENT_NAME_WIDTH).alias("event_name"),
        "event_date",
        truncate(event_city(F.col("title")), CITY_WIDTH).alias("city"),
    )


def course_headings(facts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Headings that read as courses: page_name, the page's ``extra`` columns, heading_no, group_name
    (cut to 20), cp, length_km. Headings whose length is no number give no row."""
    heads = facts.select("page_name", "event_date", *extra, F.explode(markup.headings_of(F.col("elements"))).alias("h"))
    heading = F.col("h.heading")
    return (
        heads.where(course_match(heading))
        .select(
            "page_name",
            "event_date",
            *extra,
            F.col("h.heading_no").alias("heading_no"),
            *[c.alias(name) for name, c in course_key(heading).items()],
        )
        .where(F.col("length_km").isNotNull())
    )


def distances(facts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw courses: distinct (event_date, group_name, cp, length_km) within each page, with the page's
    ``extra`` columns."""
    return (
        course_headings(extractable(facts).where("has_h2"), extra)
        .select("page_name", "event_date", "group_name", "cp", "length_km", *extra)
        .dropDuplicates(["page_name", "event_date", "group_name", "cp", "length_km"])
    )


def printed_fields(line: Column) -> Column:
    """The fields of a result line as printed (row, name, qualification, bib, birth year, time, gap, place,
    team), or NULL for other lines. One regex replacement yields all; it leaves a line that does not match
    unchanged."""
    fields = F.when(line.rlike(RESULT_TAIL), F.regexp_replace(line, RESULT, _FIELDS))
    return F.when(fields != line, F.split(fields, _SEP, 9))


def typed_fields(printed: str) -> list[Column]:
    """The nine typed fields, and place_text (the place as printed), of a column of printed fields."""
    return [
        F.element_at(printed, 1).try_cast("int").alias("position_number"),
        F.element_at(printed, 2).alias("full_name"),
        F.element_at(printed, 9).alias("team"),
        F.nullif(F.element_at(printed, 3), F.lit("")).alias("qualification"),
        F.element_at(printed, 4).try_cast("int").alias("bib_number"),
        F.element_at(printed, 5).try_cast("int").alias("birth_year"),
        finish_place(F.element_at(printed, 8)).alias("finish_position"),
        F.element_at(printed, 6).alias("result_time"),
        F.element_at(printed, 7).alias("time_gap"),
        F.element_at(printed, 8).alias("place_text"),
    ]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Result lines to the nine typed fields and place_text; lines that are no result row are dropped.
    Keeps every other input column."""
    split = computed_once(lines, _f=printed_fields(F.col("line")))
    return split.where(F.col("_f").isNotNull()).select(*[c for c in lines.columns if c != "line"], *typed_fields("_f"))


def blocks_of(facts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Result blocks of the given pages: page_name, event_date, the page's ``extra`` columns,
    heading_no, group_name and the block's lines as an array.

    Headings and block texts are computed once per page; each heading then splits only its
    own block, so no exploded row carries the other blocks of the page.
    """
    e = F.col("elements")
    pages = computed_once(
        facts.select("page_name", "event_date", *extra, "elements"),
        heads=markup.headings_of(e),
        blocks=markup.blocks_of(e),
    )
    per_heading = pages.select(
        "page_name",
        "event_date",
        *extra,
        F.explode(
            F.transform(
                F.filter("heads", lambda h: h["block_no"].isNotNull()),
                lambda h: F.struct(
                    h["heading_no"].alias("heading_no"),
                    h["group_name"].alias("group_name"),
                    markup.split_lines(F.element_at(F.col("blocks"), h["block_no"] + 1)).alias("lines"),
                ),
            )
        ).alias("h"),
    )
    return per_heading.select("page_name", "event_date", *extra, "h.heading_no", "h.group_name", "h.lines")


def lines_of(facts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines of the result blocks: the columns of ``blocks_of`` with line_no and line."""
    blocks = blocks_of(facts, extra)
    return blocks.select(*[c for c in blocks.columns if c != "lines"], F.posexplode("lines").alias("line_no", "line"))


RESULT_COLUMNS = [
    "page_name", "event_date", "group_name", "position_number", "full_name", "team", "qualification",
    "bib_number", "birth_year", "finish_position", "result_time", "time_gap",
]


def unparsed_lines(facts: DataFrame) -> DataFrame:
    """Block lines that are neither blank nor result rows."""
    filled = F.col("line").rlike(r"[^\t-\r\x1c-\x1f\x85\p{Z}]")
    return lines_of(facts).where(filled & ~is_result(F.col("line"))).select("page_name", "heading_no", "line_no", "line")


def page_counts(facts: DataFrame) -> DataFrame:
    """How many events, courses and results each accepted page yields, counted on the page's own
    row, so that each page is parsed once and nothing is joined. Relay pages yield none."""
    e = F.col("elements")
    pages = computed_once(
        accepted(facts).select("page_name", "relay", "has_h1", "elements"),
        heads=markup.headings_of(e), blocks=markup.blocks_of(e),
    )
    courses = F.transform(
        F.filter("heads", lambda h: course_match(h["heading"])),
        lambda h: F.struct(*[c.alias(name) for name, c in course_key(h["heading"]).items()]),
    )
    rows = F.transform(
        F.filter("heads", lambda h: h["block_no"].isNotNull()),
        lambda h: F.size(F.filter(markup.split_lines(F.element_at(F.col("blocks"), h["block_no"] + 1)), is_result)),
    )
    counts = {
        "events": F.col("has_h1").cast("int"),
        "courses": F.size(F.array_distinct(F.filter(courses, lambda c: c["length_km"].isNotNull()))),
        "results": F.aggregate(rows, F.lit(0).cast("bigint"), lambda total, n: total + n),
    }
    return pages.select(
        "page_name", F.col("relay").alias("is_relay"),
        *[F.when(F.col("relay"), F.lit(0)).otherwise(F.greatest(c, F.lit(0))).cast("bigint" if name == "results" else "int").alias(name)
          for name, c in counts.items()],
    )


def results(facts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw results of extractable pages with an h2, with the page's ``extra`` columns; duplicates kept."""
    parsed = parse_lines(lines_of(extractable(facts).where("has_h2"), extra))
    return parsed.withColumn("qualification", truncate(F.col("qualification"), QUALIFICATION_WIDTH)).select(
        *RESULT_COLUMNS, *extra
    )
