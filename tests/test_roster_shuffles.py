"""The roster filter must not add a shuffle of partial averages to the stats aggregation."""

from dataclasses import replace

from hashmark.transforms.batches import Batches
from hashmark.transforms.facts import summarise_stats
from tests.builders import LOAD_SETTINGS, configured, write_feeds, values
from tests.shuffles import NO_BROADCAST_CONF, count_shuffles


def test_roster_filtered_aggregation_reuses_slot_join_partitioning(spark, tmp_path):
    feeds = write_feeds(
        spark, tmp_path, weekly_stats=[{}, dict(player_id="p2")], rosters=[{}]
    )
    with configured(spark, NO_BROADCAST_CONF):
        summaries_df = summarise_stats(
            Batches(
                feeds, replace(LOAD_SETTINGS, current_roster_only=True)
            ).placed_stats
        )
        assert count_shuffles(summaries_df, "player_id", "time_slot") == 0
        assert values(summaries_df, "player_id", "is_wanted") == [
            ("p1", True),
            ("p2", False),
        ]
