"""Expose the tables in a data directory as typed SQL views, parsing raw lines with the same logic as the jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.activity import queries as activity
from tallyworks.activity.events import EVENT_SCHEMA
from tallyworks.ledger.offsets import ranges
from tallyworks.ledger.queries import LEDGER_TABLE
from tallyworks.meetups.queries import TRIOS, VISITS
from tallyworks.music import queries as music
from tallyworks.music.catalogue import ITEM_SCHEMA
from tallyworks.pageviews import queries as pageviews
from tallyworks.pageviews.dumps import entries
from tallyworks.people import queries as people
from tallyworks.people.register import RESIDENT_SCHEMA
from tallyworks.sources.json_lines import records
from tallyworks.sources.tables import Table
from tallyworks.texts import queries as texts
from tallyworks.votes.messages import parse_messages
from tallyworks.votes.parties import party_names
from tallyworks.votes.schema import MESSAGES, PARTIES, VOTERS

# Maps each view name to its source table and transform. None exposes the table unchanged.
VIEWS: dict[str, tuple[Table, Callable[[DataFrame], DataFrame] | None]] = {
    "messages": (MESSAGES, parse_messages),
    "parties": (PARTIES, party_names),
    "voters": (VOTERS, None),
    "saved_ranges": (LEDGER_TABLE, ranges),
    "pageviews": (pageviews.LINES, entries),
    "texts": (texts.LINES, None),
    "events": (activity.LINES_TABLE, partial(records, schema=EVENT_SCHEMA)),
    "people": (people.LINES, partial(records, schema=RESIDENT_SCHEMA)),
    "music": (music.LINES, partial(records, schema=ITEM_SCHEMA)),
    "visits": (VISITS, None),
    "trios": (TRIOS, None),
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temporary view for each entry in `VIEWS` whose table exists in `data_dir`, and return their names."""
    available_views = {
        name: (table, transform)
        for name, (table, transform) in VIEWS.items()
        if table.exists(spark, data_dir)
    }
    for name, (table, transform) in available_views.items():
        df = table.read(spark, data_dir)
        (transform(df) if transform else df).createOrReplaceTempView(name)
    return list(available_views)
