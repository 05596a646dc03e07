"""Tests for the number of times a micro-batch shuffles the week partitions it rewrites."""

from hashmark.streaming.statistics import LiveFacts
from hashmark.transforms.batches import Batches
from tests.builders import LOAD_SETTINGS, make_feed_table, write_feeds, values
from tests.shuffles import count_shuffles, capture_staged_dfs


def test_streaming_facts_are_shuffled_once_per_batch(
    spark, root, tmp_path, monkeypatch
):
    job = LiveFacts(
        root, Batches(write_feeds(spark, tmp_path / "feeds"), LOAD_SETTINGS)
    )
    staged_dfs = capture_staged_dfs(monkeypatch)
    for batch_id, rows in enumerate(
        ([dict(carries=1.0)], [dict(carries=3.0), dict(player_name="A", carries=9.0)])
    ):
        job.load_batch(
            spark.createDataFrame(make_feed_table("weekly_stats", rows)), batch_id
        )
    assert values(job.table.read(), "player_name", "carries_avg") == [("Al", 2.0)]
    assert count_shuffles(staged_dfs[-1], "opponent_abbr", "time_slot") == 1
