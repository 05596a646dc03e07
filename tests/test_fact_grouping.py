"""Tests that averaging statistics buffers the rows only once per task."""

import re

from hashmark.transforms.batches import Batches
from hashmark.transforms.facts import summarise_stats
from tests.builders import LOAD_SETTINGS, configured, write_feeds, values
from tests.shuffles import NO_BROADCAST_CONF


def test_averaging_and_player_name_selection_share_one_sort(spark, tmp_path):
    stat_rows = [("Al", 1.0), ("Alf", 2.0), (None, 7.0), ("Alf", 4.0), (None, 8.0)]
    feeds = write_feeds(
        spark,
        tmp_path,
        weekly_stats=[
            dict(player_name=name, carries=carries) for name, carries in stat_rows
        ],
    )
    with configured(spark, NO_BROADCAST_CONF):
        summary_df = summarise_stats(Batches(feeds, LOAD_SETTINGS).placed_stats)
        post_join_plan = (
            summary_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("ShuffledHashJoin")[0]
        )
        assert re.findall(r"(HashAggregate|Sort|Exchange)\b", post_join_plan) == [
            "Sort"
        ]
        assert values(
            summary_df,
            "player_name",
            "carries_avg",
            "stat_rows",
            "is_complete",
            "is_kept",
        ) == [
            (None, 7.0, 1, False, True),
            (None, 8.0, 1, False, True),
            ("Al", 1.0, 1, True, False),
            ("Alf", 3.0, 2, True, True),
        ]
