"""Named queries over a folder of project tables.

Every function takes a SparkSession and the folder that holds the tables
(``protocol_pages.parquet``, ``raw_results.parquet``, ...) and returns a DataFrame.
They are thin compositions of the operators in ``racetables.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import date_label, page_date
from .functions.keys import natural_key_hash
from .functions.numbers import finish_place, length_km
from .functions.text import clean_city, clean_text
from .operators import checks, extract, link, normalize, pagelog, ratings, reports
from .operators import markup
from .operators.joins import parts_to_fan_out
from .plans import repair
from .session import new_work_dir
from .sources.tables import read_table

# ------------------------------------------------------------------ pages


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "protocol_pages")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return extract.page_facts(extract.page_texts(_listing(spark, folder)))


def _readable(spark: SparkSession, folder: str) -> DataFrame:
    """Latest versions that decode (no byte 0x98), with their markup elements."""
    return _facts(spark, folder).where(~F.col("bad_encoding"))


def decode_pages(spark: SparkSession, folder: str) -> DataFrame:
    texts = extract.page_texts(_listing(spark, folder))
    return texts.select("page_name", "html")


def page_dates(spark: SparkSession, folder: str) -> DataFrame:
    names = _listing(spark, folder).select("page_name").distinct()
    return names.select("page_name", page_date(F.col("page_name")).alias("event_date"))


def page_date_labels(spark: SparkSession, folder: str) -> DataFrame:
    names = _listing(spark, folder).select("page_name").distinct()
    return names.select("page_name", date_label(page_date(F.col("page_name"))).alias("date_label"))


def pages_with_tag(spark: SparkSession, folder: str) -> DataFrame:
    return _readable(spark, folder).select("page_name", "has_h1", "has_h2")


def page_titles(spark: SparkSession, folder: str) -> DataFrame:
    return _readable(spark, folder).select("page_name", "title")


def page_headings(spark: SparkSession, folder: str) -> DataFrame:
    return markup.headings(_readable(spark, folder)).select("page_name", "heading_no", "heading")


def group_labels(spark: SparkSession, folder: str) -> DataFrame:
    return markup.headings(_readable(spark, folder)).select("page_name", "heading_no", "group_name")


def pair_headings_with_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return markup.headings(_readable(spark, folder)).select("page_name", "heading_no", "block_no")


def block_lines(spark: SparkSession, folder: str) -> DataFrame:
    return extract.lines_of(_readable(spark, folder)).select("page_name", "heading_no", "group_name", "line_no", "line")


def clean_text_titles(spark: SparkSession, folder: str) -> DataFrame:
    titles = _readable(spark, folder).select("page_name", "title")
    return titles.select("page_name", "title", clean_text(F.col("title")).alias("cleaned"))


def event_names(spark: SparkSession, folder: str) -> DataFrame:
    facts = _readable(spark, folder).where(F.col("title").isNotNull() & F.col("event_date").isNotNull())
    return facts.select("page_name", "title", extract.event_name(F.col("title"), F.col("date_label")).alias("event_name"))


def event_cities(spark: SparkSession, folder: str) -> DataFrame:
    facts = _readable(spark, folder).where(F.col("title").isNotNull())
    return facts.select("page_name", extract.event_city(F.col("title")).alias("city"))


def drop_relay_pages(spark: SparkSession, folder: str) -> DataFrame:
    facts = _readable(spark, folder).where(F.col("has_h1") & F.col("event_date").isNotNull())
    return facts.select("page_name", "event_name", F.col("relay").alias("is_relay"))


def lengths_km(spark: SparkSession, folder: str) -> DataFrame:
    heads = markup.headings(_readable(spark, folder))
    f = extract.course_fields(F.col("heading"))
    return heads.where(extract.course_match(F.col("heading"))).select(
        "page_name",
        "heading_no",
        f["length_text"].alias("length_text"),
        f["unit"].alias("unit"),
        length_km(f["length_text"], f["unit"]).alias("length_km"),
    )


def parse_course_headings(spark: SparkSession, folder: str) -> DataFrame:
    return extract.course_headings(_readable(spark, folder)).select("page_name", "heading_no", "group_name", "cp", "length_km")


def _parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return extract.parse_lines(extract.lines_of(_readable(spark, folder)))


def parse_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed_lines(spark, folder).select(
        "page_name", "heading_no", "line_no", "group_name", "position_number", "full_name", "team",
        "qualification", "bib_number", "birth_year", "finish_position", "result_time", "time_gap",
    )


def finish_places(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parsed_lines(spark, folder)
    return parsed.select(
        "page_name", "heading_no", "line_no", "place_text",
        F.col("place_text").startswith("=").alias("tied"),
        finish_place(F.col("place_text")).alias("finish_position"),
    )


def unparsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return extract.unparsed_lines(_readable(spark, folder))


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    return extract.quarantine(_facts(spark, folder))


def extract_events(spark: SparkSession, folder: str) -> DataFrame:
    return extract.events(_facts(spark, folder))


def extract_distances(spark: SparkSession, folder: str) -> DataFrame:
    return extract.distances(_facts(spark, folder))


def extract_results(spark: SparkSession, folder: str) -> DataFrame:
    return extract.results(_facts(spark, folder))


def page_extract_counts(spark: SparkSession, folder: str) -> DataFrame:
    return extract.page_counts(_facts(spark, folder))


def group_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Winners of every group, paired with every event of the same date, from the pages."""
    facts = _facts(spark, folder)
    winners = extract.results(facts).where(F.col("finish_position") == 1).select(
        "event_date", "group_name", "full_name", "birth_year", "team", "result_time"
    )
    events = extract.events(facts).select("event_date", "event_name", "city").distinct()
    return winners.join(events, "event_date").select(
        "event_date", "event_name", "city", "group_name", "full_name", "birth_year", "team", "result_time"
    ).distinct()


# ------------------------------------------------------------------ page log


def new_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pagelog.new_pages(_listing(spark, folder), read_table(spark, folder, "page_log"))


# Fixed run time of the log-row query, so that its output is reproducible.
LOG_RUN_TS = "2026-01-01 06:00:00"


def page_log_rows(spark: SparkSession, folder: str, run_ts: str = LOG_RUN_TS) -> DataFrame:
    fresh = pagelog.new_pages(_listing(spark, folder), read_table(spark, folder, "page_log"))
    facts = extract.page_facts(extract.decoded(fresh))
    return pagelog.page_log_rows(extract.accepted(facts), F.lit(run_ts))


def orphan_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    return pagelog.orphan_log_entries(read_table(spark, folder, "page_log"), _listing(spark, folder))


def changed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pagelog.changed_pages(_listing(spark, folder), read_table(spark, folder, "page_log"))


def duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pagelog.duplicate_pages(_listing(spark, folder))


# ------------------------------------------------------------------ staged batch


def _raw(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "raw_events"),
        read_table(spark, folder, "raw_distances"),
        read_table(spark, folder, "raw_results"),
    )


def clean_city_names(spark: SparkSession, folder: str) -> DataFrame:
    cities = read_table(spark, folder, "raw_events").select("city").unionByName(
        read_table(spark, folder, "race_events").select("city")
    ).where(F.col("city").isNotNull()).distinct()
    return cities.select("city", clean_city(F.col("city")).alias("cleaned"))


def truncate_columns(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.truncate_events(read_table(spark, folder, "raw_events"))


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.distinct_events(read_table(spark, folder, "raw_events"))


def distinct_groups(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.distinct_groups(read_table(spark, folder, "raw_distances"))


def distinct_participants(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.distinct_participants(read_table(spark, folder, "raw_results"))


def project_results(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.project_results(read_table(spark, folder, "raw_results"))


def participant_teams(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.participant_teams(normalize.distinct_participants(read_table(spark, folder, "raw_results")))


def link_groups_to_events(spark: SparkSession, folder: str) -> DataFrame:
    ev, ds, _ = _raw(spark, folder)
    return link.link_groups_to_events(normalize.distinct_groups(ds), normalize.distinct_events(ev))


def link_results_to_events(spark: SparkSession, folder: str) -> DataFrame:
    ev, _, rs = _raw(spark, folder)
    return link.link_results_to_events(normalize.project_results(rs), normalize.distinct_events(ev))


def link_results_to_groups(spark: SparkSession, folder: str) -> DataFrame:
    ev, ds, rs = _raw(spark, folder)
    events = normalize.distinct_events(ev)
    res_ev = link.link_results_to_events(normalize.project_results(rs), events, named=False)
    grp_ev = link.link_groups_to_events(normalize.distinct_groups(ds), events)
    return link.link_results_to_groups(res_ev, grp_ev, parts=parts_to_fan_out(rs))


def link_results_to_participants(spark: SparkSession, folder: str) -> DataFrame:
    ev, ds, rs = _raw(spark, folder)
    n = normalize.normalize(ev, ds, rs)
    return link.batch_facts(n["events"], n["groups"], n["participants"], n["results"])


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    events = normalize.distinct_events(read_table(spark, folder, "raw_events"))
    return events.select(
        "event_name", "event_date", "city",
        natural_key_hash(F.col("event_name"), F.col("event_date"), F.col("city")).alias("event_key"),
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    ev, _, rs = _raw(spark, folder)
    return checks.check_not_null(ev, rs)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    ev, ds, rs = _raw(spark, folder)
    n = normalize.normalize(ev, ds, rs)
    # Results link by these columns alone, so those that repeat them repeat at each of their events.
    repeated = checks.duplicate_keys(n["results"], ["event_date", "group_name", "full_name", "birth_year"])
    return link.batch_facts(n["events"], n["groups"], n["participants"], repeated)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return checks.conform_types(*_raw(spark, folder))


def shared_date_events(spark: SparkSession, folder: str) -> DataFrame:
    return checks.shared_date_events(normalize.distinct_events(read_table(spark, folder, "raw_events")))


def unmatched_results(spark: SparkSession, folder: str) -> DataFrame:
    ev, ds, rs = _raw(spark, folder)
    return checks.unmatched_results(
        normalize.distinct_events(ev), normalize.distinct_groups(ds), normalize.project_results(rs)
    )


# ------------------------------------------------------------------ stored warehouse


def _warehouse(spark: SparkSession, folder: str):
    return tuple(read_table(spark, folder, t) for t in ("race_events", "group_params", "participants", "race_results"))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(*_warehouse(spark, folder))


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    ev, gr, pa, _ = _warehouse(spark, folder)
    return reports.audit_warehouse(ev, gr, pa)


def consolidate_participants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.consolidate_participants(read_table(spark, folder, "participants"))


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write repaired copies of the stored tables and return the results that remain."""
    output = new_work_dir(spark, "repair")
    repair.repair_warehouse(spark, *_warehouse(spark, folder), output)
    return spark.read.parquet(f"{output}/race_results")


def upsert_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored participants merged with the batch's to a new folder, and return what it holds."""
    batch = normalize.participant_teams(normalize.distinct_participants(read_table(spark, folder, "raw_results")))
    output = f"{new_work_dir(spark, 'participants')}/participants"
    reports.upsert_participants(read_table(spark, folder, "participants"), batch).write.parquet(output)
    return spark.read.parquet(output)


def group_podiums(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_podiums(*_warehouse(spark, folder))


def participant_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.participant_history(*_warehouse(spark, folder))


def participant_summary(spark: SparkSession, folder: str) -> DataFrame:
    ev, _, pa, rs = _warehouse(spark, folder)
    return reports.participant_summary(pa, rs, ev)


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    ev, gr, _, rs = _warehouse(spark, folder)
    return reports.event_summary(ev, gr, rs)


def course_catalog(spark: SparkSession, folder: str) -> DataFrame:
    ev, gr, _, rs = _warehouse(spark, folder)
    return reports.course_catalog(ev, gr, rs)


def course_pace(spark: SparkSession, folder: str) -> DataFrame:
    ev, gr, _, rs = _warehouse(spark, folder)
    return reports.course_pace(ev, gr, rs)


def club_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.club_seasons(read_table(spark, folder, "raw_results"))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.name_variants({t: read_table(spark, folder, t) for t in ("participants", "partner_participants")})


def athlete_progression(spark: SparkSession, folder: str) -> DataFrame:
    return reports.athlete_progression(*_warehouse(spark, folder))


def late_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pagelog.late_pages(_listing(spark, folder))


def athlete_ratings(spark: SparkSession, folder: str) -> DataFrame:
    _, _, pa, rs = _warehouse(spark, folder)
    return ratings.athlete_ratings(pa, rs)


def athlete_streaks(spark: SparkSession, folder: str) -> DataFrame:
    ev, _, pa, rs = _warehouse(spark, folder)
    return reports.athlete_streaks(ev, pa, rs)
