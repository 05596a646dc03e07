"""End-to-end tests for the warehouse load."""

import json
import shutil
import uuid
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hashmark import Feeds
from hashmark.plans import loads
from hashmark.reports.loads import rejected_rows
from hashmark.schemas import FACTS, LINES, PLAYERS, PROPS
from hashmark.sources.layouts import MissingColumnError
from hashmark.sources.snapshot import FILE_NAMES
from hashmark.transforms.batches import Batches
from tests.builders import (
    LOAD_SETTINGS,
    make_arrow_table,
    make_fact,
    make_feed_table,
    make_event_odds,
    write_feeds,
    make_event_listing,
    values,
)

NEXT_DAY_SETTINGS = replace(
    LOAD_SETTINGS, run_time=datetime(2024, 12, 2), recent_weeks=1
)


def write_daily_feeds(spark, output_dir, carries: int, **extra_feeds) -> Feeds:
    return write_feeds(
        spark,
        output_dir,
        schedules=[{}, {"week": 2}],
        weekly_stats=[
            {"player_id": None, "carries": carries},
            {"player_id": "p2", "week": 2, "carries": carries},
        ],
        team_desc=[
            {"team_abbr": "KC", "team_name": f"Name {carries}"},
            {"team_name": "No code"},
        ],
        betting_lines=[{"spread_close": str(carries)}, {"line_timestamp": "pending"}],
        event_listings=[make_event_listing()],
        event_odds=[
            make_event_odds(("Over", "Al", None, 100 * carries)),
            {"body": "<html>"},
        ],
        **extra_feeds,
    )


@pytest.fixture
def corrected(spark, tmp_path) -> Feeds:
    return write_daily_feeds(spark, tmp_path / "feeds", carries=2, rosters=[{}])


def write_facts(output_dir, facts: list[dict], columns=FACTS.columns) -> None:
    for spec in (LINES, PROPS, PLAYERS):
        pq.write_table(
            make_arrow_table([], spec.columns),
            output_dir / f"{FILE_NAMES[spec.name]}.parquet",
        )
    pq.write_table(
        make_arrow_table(facts, columns),
        output_dir / f"{FILE_NAMES[FACTS.name]}.parquet",
    )


def test_rejected_rows_preserve_raw_source_columns(spark, tmp_path):
    feeds = write_feeds(spark, tmp_path)
    raw_table = make_feed_table("weekly_stats", [{"player_name": None}]).append_column(
        "player_display_name", [["A."]]
    )
    raw_table = raw_table.rename_columns({"team": "recent_team"})
    pq.write_table(raw_table, tmp_path / "weekly_stats.parquet")
    assert (
        list(
            map(json.loads, values(rejected_rows(Batches(feeds, LOAD_SETTINGS)), "raw"))
        )
        == raw_table.to_pylist()
    )


def test_existing_row_is_not_counted_as_new_when_repaired_and_load_ts_equals_run_time(
    spark, tmp_path
):
    write_feeds(spark, tmp_path, weekly_stats=[{"player_id": "p2"}], rosters=[{}])
    write_facts(
        tmp_path,
        [
            make_fact(player_id=player_id, load_ts=datetime(2024, 12, 1))
            for player_id in ("legacy_1", "p3")
        ],
    )
    summary_df = loads.warehouse_append_load(
        spark, str(tmp_path), LOAD_SETTINGS
    ).filter(f"table_name = '{FACTS.name}'")
    assert values(summary_df, "row_count", "new_rows") == [(3, 1)]
