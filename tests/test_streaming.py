"""Tests for streaming jobs with late, replayed and out-of-order micro-batches."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hashmark.plans.sql import load_statement
from hashmark.schemas import LINES, PROPS, ddl
from hashmark.sources.parquet_layouts import LayoutWatch
from hashmark.sources.snapshot import Snapshot
from hashmark.streaming.alerts import LATEST_MAIN_LINES, PropMoveAlerts
from hashmark.streaming.job import read_file_stream
from hashmark.streaming.odds import (
    MALFORMED_RESPONSES,
    PENDING_FETCHES,
    LiveLines,
    LiveProps,
)
from hashmark.streaming.quotes import HourlyBars, LineBoard, QuoteSessions
from hashmark.streaming.replay import ReplaySource, replay
from hashmark.streaming.statistics import LiveFacts, LivePlayers
from hashmark.transforms.batches import Batches
from hashmark.warehouse.table import KeyedTable, StagedChange
from tests.builders import (
    LOAD_SETTINGS,
    make_arrow_table,
    make_feed_table,
    make_event_odds,
    make_df,
    write_feeds,
    make_line,
    at_minute,
    make_event_listing,
    make_prop,
    values,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def batches(spark, tmp_path) -> Batches:
    return Batches(
        write_feeds(spark, tmp_path, schedules=[{}, {"week": 2}]), LOAD_SETTINGS
    )


@pytest.fixture
def feed(spark):
    return lambda name, *rows: spark.createDataFrame(make_feed_table(name, rows))


def load_batches_with_replay(job, *batches):
    """Load each batch twice, simulating a restart just before its checkpoint commit, and return the output table."""
    for batch_id, batch_df in enumerate(batches):
        job.load_batch(batch_df, batch_id)
        job.load_batch(batch_df, batch_id)
    return job.table.read()


def test_board_counts_late_quote_without_overwriting_newer_values(spark, root):
    micro_batches = (
        [make_line(10, spread_close=-3.0)],
        [make_line(20, home_moneyline=0)],
        [make_line(0, spread_close=-1.0, total_close=44.0)],
    )
    board_df = load_batches_with_replay(
        LineBoard(root),
        *(make_df(spark, rows, LINES.columns) for rows in micro_batches),
    )
    columns = (
        "quotes",
        "last_quote_ts",
        "spread_close",
        "total_close",
        "home_moneyline",
        "away_moneyline",
    )
    assert values(board_df, *columns) == [(3, at_minute(20), -3, 44, 0, None)]


def test_late_quote_updates_its_event_time_window(spark, root):
    micro_batches = [
        make_line(30, spread_close=2.0),
        make_line(60, spread_close=9.0),
    ], [make_line(0, spread_close=3.0), make_line(59)]
    bars_df = load_batches_with_replay(
        HourlyBars(root),
        *(make_df(spark, rows, LINES.columns) for rows in micro_batches),
    )
    columns = (
        "hour_start",
        "quotes",
        "first_spread",
        "high_spread",
        "low_spread",
        "last_spread",
    )
    assert values(bars_df, *columns) == [
        (at_minute(0), 2, 3, 3, 2, 2),
        (at_minute(60), 1, 9, 9, 9, 9),
    ]


def test_late_quote_can_merge_two_sessions(spark, root):
    micro_batches = [make_line(0), make_line(60), make_line(90.001)], [
        make_line(30, book="FanDuel", season=None)
    ]
    sessions_df = load_batches_with_replay(
        QuoteSessions(root),
        *(make_df(spark, rows, LINES.columns) for rows in micro_batches),
    )
    assert values(sessions_df, "first_ts", "last_ts", "quotes", "books") == [
        (at_minute(0), at_minute(60), 3, 2),
        (at_minute(90.001), at_minute(90.001), 1, 1),
    ]


def test_sessions_do_not_depend_on_arrival_order(spark, root, small_data):
    unordered_source = ReplaySource(
        Snapshot(spark, small_data).lines,
        F.hash("line_timestamp", "book"),
        deliveries=4,
    )
    sessions_df = replay(QuoteSessions(root), unordered_source).drop(
        "book_names", "game_week"
    )
    assert_same_rows(
        sessions_df, run_sql(load_statement("stream_quote_sessions"), small_data)
    )


def test_late_stats_update_averages_and_max_player_name_takes_precedence(
    root, batches, feed
):
    records = [("AL", 9), ("Al", 1), ("AL", 9), ("Al", 2)]
    micro_batches = [
        feed("weekly_stats", {"player_name": name, "carries": carries})
        for name, carries in records
    ]
    assert values(
        load_batches_with_replay(LiveFacts(root, batches), *micro_batches),
        "player_name",
        "carries_avg",
        "sacks_avg",
    ) == [("Al", 1.5, None)]


def test_late_row_from_earlier_week_does_not_overwrite_player(root, batches, feed):
    micro_batches = feed(
        "weekly_stats", {"week": 2, "team": "LV", "position": None}
    ), feed("weekly_stats", {"stat_seq": 9})
    players_df = load_batches_with_replay(LivePlayers(root, batches), *micro_batches)
    assert values(players_df, "last_team", "primary_position", "week") == [
        ("LV", None, 2)
    ]


def test_quotes_are_deduplicated_across_batches(root, batches, feed):
    first_df = feed(
        "betting_lines", {"spread_close": "1"}, {"line_timestamp": "pending"}
    )
    second_df = feed(
        "betting_lines", {"spread_close": "2"}, {"spread_close": "3", "week": 2}
    )
    assert values(
        load_batches_with_replay(LiveLines(root, batches), first_df, second_df),
        "spread_close",
    ) == [1, 3]


def test_props_are_buffered_until_poll_arrives_and_lowest_fetch_id_is_kept(
    root, batches, feed
):
    def make_responses(polls=(), fetches=()):
        return feed("event_listings", *polls).unionByName(
            feed("event_odds", *fetches), allowMissingColumns=True
        )

    job = LiveProps(root, batches)
    early_fetches = [
        make_event_odds(("Over", "Al", 1.5, 500), ("Over", "Al", 2.5, 500), fetch_id=5),
        {"fetch_id": 6, "body": "{"},
    ]
    job.load_batch(
        make_responses(
            fetches=[
                *early_fetches,
                make_event_odds(("Over", "Al", 9.5, 100), fetch_id=7, poll_id=1),
            ]
        ),
        0,
    )
    assert values(job.table.read()) == []
    assert values(KeyedTable(root, PENDING_FETCHES).read(), "fetch_id") == [5, 7]

    job.load_batch(make_responses(polls=[make_event_listing()]), 1)
    assert values(job.table.read(), "line_value", "over_odds") == [
        (1.5, 500),
        (2.5, 500),
    ]

    job.load_batch(
        make_responses(fetches=[make_event_odds(("Over", "Al", 1.5, 300), fetch_id=3)]),
        2,
    )
    job.load_batch(
        make_responses(polls=[make_event_listing()], fetches=early_fetches), 3
    )
    assert values(job.table.read(), "line_value", "over_odds") == [
        (1.5, 300),
        (2.5, 500),
    ]
    assert values(
        KeyedTable(root, MALFORMED_RESPONSES).read(), "poll_id", "fetch_id", "body"
    ) == [(0, 6, "{")]
    assert values(KeyedTable(root, PENDING_FETCHES).read(), "fetch_id") == [7]


def test_alerts_recover_from_crash_between_table_publishes(spark, root, monkeypatch):
    line_by_minute = {0: 100.0, 1: 110.0, 2: None, 3: 120.0, 4: 108.0, 5: 108.0}
    rows = [
        make_prop(minute, line_value=value) for minute, value in line_by_minute.items()
    ]
    rows.append(make_prop(1, line_value=50.0, over_odds=-900, under_odds=500))
    source = ReplaySource(make_df(spark, rows, PROPS.columns), F.unix_micros("ts"))
    original_publish = StagedChange.publish

    def publish_or_crash(change, name=None):
        if change.table.spec is LATEST_MAIN_LINES:
            raise OSError("stopped")
        original_publish(change, name)

    for batch_index in range(source.deliveries):
        source.deliver(batch_index)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StagedChange, "publish", publish_or_crash)
            PropMoveAlerts(root).catch_up(source.stream)
        PropMoveAlerts(root).catch_up(source.stream)

    assert values(
        PropMoveAlerts(root).table.read(),
        "ts",
        "previous_ts",
        "line_value",
        "previous_line",
    ) == [
        (at_minute(1), at_minute(0), 110, 100),
        (at_minute(4), at_minute(3), 108, 120),
    ]


def write_backdated_file(
    directory: Path, file_name: str, table, age_days: float
) -> None:
    directory.mkdir(exist_ok=True)
    pq.write_table(table, directory / file_name)
    os.utime(directory / file_name, (time.time() - age_days * 86_400,) * 2)


def test_files_with_old_modification_times_are_processed(root, tmp_path):
    for minute, age_days in enumerate((0, 30, 10_000)):
        write_backdated_file(
            tmp_path / "quotes",
            f"{age_days}.parquet",
            make_arrow_table([make_line(minute)], LINES.columns),
            age_days,
        )
        LineBoard(root).catch_up(
            read_file_stream(root.parent / "quotes", ddl(LINES.columns))
        )
    assert values(LineBoard(root).table.read(), "quotes") == [3]


def test_files_arriving_together_form_one_batch_regardless_of_modification_time(
    root, tmp_path
):
    for minute, (value, age_days) in enumerate([(50.0, 0), (100.0, 2), (100.0, 1)]):
        table = make_arrow_table([make_prop(minute, line_value=value)], PROPS.columns)
        write_backdated_file(tmp_path / "props", f"{minute}.parquet", table, age_days)
    PropMoveAlerts(root).catch_up(
        read_file_stream(root.parent / "props", ddl(PROPS.columns))
    )
    assert values(PropMoveAlerts(root).table.read(), "previous_line", "line_value") == [
        (50, 100)
    ]


def test_single_player_batch_rewrites_only_its_bucket(root, batches, feed):
    job = LivePlayers(root, batches, buckets=4)
    job.load_batch(
        feed("weekly_stats", *({"player_id": f"p{i}"} for i in range(40))), 0
    )
    files_before = set(job.table.read().inputFiles())
    job.load_batch(feed("weekly_stats", {"week": 2, "team": "LV"}), 1)
    assert (
        len(files_before) == 4
        and len(files_before & set(job.table.read().inputFiles())) == 3
    )
    assert values(job.table.read(), "last_team") == ["KC"] * 39 + ["LV"]


def test_schema_drift_fails_stream_until_file_is_rewritten(
    spark, root, batches, tmp_path
):
    landing_dir = tmp_path / "landing"
    job = LiveLines(root, batches)
    landing_dir.mkdir()
    first_table, second_table = (
        make_feed_table("betting_lines", [{"book": book}]) for book in ("DK", "FD")
    )
    pq.write_table(first_table, landing_dir / "first.parquet")
    monitor = LayoutWatch(
        root.parent / "landing", spark.read.parquet(str(landing_dir)).schema
    )
    stream_df = read_file_stream(monitor.folder, monitor.schema)
    job.catch_up(stream_df, watches=[monitor])

    pq.write_table(
        second_table.rename_columns({"book": "sportsbook"}),
        landing_dir / "second.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match="second.parquet has another layout"
    ):
        job.catch_up(stream_df, watches=[monitor])
    pq.write_table(second_table, landing_dir / "second.parquet")
    job.catch_up(stream_df, watches=[monitor])
    assert values(job.table.read(), "book") == ["DraftKings", "FanDuel"]
