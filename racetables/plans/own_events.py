"""Batches whose courses and results belong to the event of their own page.

Linking by date alone gives every course and result to each event of its date. Pages say more: most name
their event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import truncate
from ..operators import extract
from ..operators.normalize import distinct_events, distinct_participants
from ..operators.plan import computed_once
from ..schemas import CITY_WIDTH, EVENT_NAME_WIDTH
from ..sources.warehouse import Warehouse
from .load import load_batch


def batch_by_page(facts: DataFrame) -> dict[str, DataFrame]:
    """The normalised tables of pages, for ``load_batch``: courses and results carry ``own_event``, the event of
    their page, or NULL on pages without one, which leaves them to every event of the date."""
    event = F.struct(truncate(F.col("event_name"), EVENT_NAME_WIDTH).alias("event_name"), truncate(extract.event_city(F.col("title")), CITY_WIDTH).alias("city"))
    facts = computed_once(facts, own_event=F.when(F.col("has_h1"), event))
    results = extract.results(facts, ("own_event",)).drop("page_name")
    return {
        "events": distinct_events(extract.events(facts)),
        "groups": extract.distances(facts, ("own_event",)).drop("page_name").distinct(),
        "participants": distinct_participants(results),
        "results": results,
    }


def load_by_page(wh: Warehouse, listing: DataFrame, staging: str, load_id: str) -> DataFrame:
    """Load the latest uploads in ``listing`` (page_name, arrived_at, content), each page under its own event.

    Pages are parsed once and the batch is staged under ``staging``. Returns the facts added."""

    def staged(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{staging}/{name}")
        return wh.spark.read.parquet(f"{staging}/{name}")

    facts = staged(extract.page_facts(extract.page_texts(listing)), "pages")
    return load_batch(wh, {name: staged(table, name) for name, table in batch_by_page(facts).items()}, load_id)
