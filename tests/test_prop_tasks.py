"""Tests for how props are partitioned for over/under pairing."""

from itertools import groupby
from unittest.mock import Mock

from pyspark.sql import functions as F

from hashmark.schemas import PROPS
from hashmark.transforms.batches import Batches
from hashmark.warehouse.load import WarehouseLoad
from hashmark.warehouse.table import KeyedTable
from tests.builders import (
    LOAD_SETTINGS,
    make_event_odds,
    write_feeds,
    at_minute,
    make_event_listing,
    values,
)

POLLS, PLAYERS = 40, 5


def make_polled_game_batches(spark, feeds_dir) -> Batches:
    outcomes = [
        (side, f"Al {i}", 1.5, -110)
        for i in range(PLAYERS)
        for side in ("Over", "Under")
    ]
    feeds = write_feeds(
        spark,
        feeds_dir,
        team_desc=[
            dict(team_abbr="KC", team_name="Kansas City"),
            dict(team_abbr="LV", team_name="Las Vegas"),
        ],
        event_listings=[
            make_event_listing(snapshot_ts=at_minute(minute)) for minute in range(POLLS)
        ],
        event_odds=[
            make_event_odds(*outcomes, poll_id=poll_id) for poll_id in range(POLLS)
        ],
    )
    return Batches(feeds, LOAD_SETTINGS)


def test_props_with_same_game_and_timestamp_stay_contiguous(spark, tmp_path):
    props = make_polled_game_batches(spark, tmp_path).props.collect()
    assert [len(list(group)) for _, group in groupby(row.ts for row in props)] == [
        PLAYERS
    ] * POLLS


def test_load_sizes_pairing_partitions_by_outcome_count_not_bytes(
    spark, root, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "hashmark.transforms.props.OUTCOMES_PER_TASK", 2 * PLAYERS, raising=False
    )
    table = Mock(wraps=KeyedTable(root, PROPS))
    table.spec = PROPS
    change = WarehouseLoad(
        make_polled_game_batches(spark, tmp_path / "feeds")
    ).stage_props(table)
    paired_df = table.stage_insert.call_args.args[0]
    partition_counts = values(
        paired_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_counts) >= POLLS // 2
    assert max(partition_counts) <= 5 * PLAYERS
    assert (
        values(change.accepted(), "over_odds", "under_odds")
        == [(-110, -110)] * POLLS * PLAYERS
    )
