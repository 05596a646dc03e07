"""Tests that quote deduplication reuses the shuffle that partitions the output files."""

from dataclasses import replace

import pytest

from hashmark import LoadMode
from hashmark.schemas import LINES
from hashmark.transforms.batches import Batches
from hashmark.warehouse.load import WarehouseLoad
from hashmark.warehouse.table import KeyedTable
from tests.builders import (
    LOAD_SETTINGS,
    configured,
    make_df,
    write_feeds,
    make_line,
    at_minute,
    values,
)
from tests.shuffles import NO_BROADCAST_CONF, count_shuffles, capture_staged_dfs


@pytest.mark.parametrize(
    ("mode", "at_noon"), [(LoadMode.DAILY_APPEND, 30.0), (LoadMode.REPLACE, 40.0)]
)
def test_matched_quotes_are_shuffled_once(
    spark, root, tmp_path, monkeypatch, mode, at_noon
):
    table = KeyedTable(root, LINES)
    table.stage_insert(
        make_df(spark, [make_line(total_close=30.0)], LINES.columns)
    ).publish()
    noon_ts = at_minute(0).isoformat()
    later_ts = at_minute(1).isoformat()
    quotes = [
        (noon_ts, "40"),
        (later_ts, "42"),
        (later_ts, "41"),
        (noon_ts, "43"),
        (later_ts, "44"),
        (None, "45"),
        (None, "45"),
    ]
    raw_rows = [dict(line_timestamp=ts, total_close=total) for ts, total in quotes]
    load = WarehouseLoad(
        Batches(
            write_feeds(spark, tmp_path / "feeds", betting_lines=raw_rows),
            replace(LOAD_SETTINGS, mode=mode),
        )
    )
    staged_dfs = capture_staged_dfs(monkeypatch)
    with configured(spark, NO_BROADCAST_CONF):
        staged_change = load.stage_lines(table)
        assert count_shuffles(staged_dfs[0], "game_id", "line_timestamp") == 1
    assert values(staged_change.set_aside(), "total_close") == [45.0, 45.0]
    staged_change.publish()
    assert values(table.read(), "line_timestamp", "total_close") == [
        (at_minute(0), at_noon),
        (at_minute(1), 42.0),
    ]
