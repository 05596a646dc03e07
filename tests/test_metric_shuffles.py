"""Load metrics must avoid skew from shuffling all of a team's rows, or all null-team rows, to one task."""

from hashmark.reports.loads import load_metrics
from hashmark.transforms.batches import Batches
from hashmark.transforms.facts import TEAM_WEEK
from tests.builders import LOAD_SETTINGS, configured, write_feeds, values
from tests.shuffles import NO_BROADCAST_CONF, get_shuffle_columns


def test_stats_are_aggregated_before_calendar_join(spark, tmp_path):
    stats = (
        [{}] * 2
        + [dict(team=None)] * 3
        + [dict(week=2), dict(week=3), dict(season=2020)]
    )
    feeds = write_feeds(
        spark, tmp_path, weekly_stats=stats, schedules=[{}, dict(week=2, gameday=None)]
    )
    with configured(spark, NO_BROADCAST_CONF):
        metrics_df = load_metrics(Batches(feeds, LOAD_SETTINGS))
        assert set(TEAM_WEEK) not in get_shuffle_columns(metrics_df)
        metrics = dict(values(metrics_df))
    assert (
        metrics["stat_rows"],
        metrics["unslotted_rows"],
        metrics["slotted_rows"],
    ) == (7, 5, 2)
