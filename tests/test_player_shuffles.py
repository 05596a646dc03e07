"""A standalone player dimension load must not materialize or shuffle fact measures."""

from hashmark.plans.loads import player_dimension_load
from hashmark.schemas import PLAYERS
from tests.builders import LOAD_SETTINGS, make_df, write_feeds, values
from tests.shuffles import count_shuffles, capture_staged_dfs


def test_player_dimension_load_does_not_materialize_or_shuffle_measures(
    spark, tmp_path, monkeypatch
):
    stats = [
        dict(player_name="Alf", carries=1.0),
        dict(position=None),
        dict(player_id="p2", week=2),
    ]
    write_feeds(spark, tmp_path, weekly_stats=stats)
    existing_players = [("p0", "Bo", "RB", "LV"), ("p1", "Alfie", "QB", "LV")]
    make_df(spark, existing_players, PLAYERS.columns).write.parquet(
        str(tmp_path / "stored_players.parquet")
    )
    staged_dfs = capture_staged_dfs(monkeypatch)
    assert values(player_dimension_load(spark, str(tmp_path), LOAD_SETTINGS)) == [
        existing_players[0],
        ("p1", "Al", None, "KC"),
    ]
    assert any(
        path.endswith("weekly_stats.parquet") for path in staged_dfs[-1].inputFiles()
    )
    assert count_shuffles(staged_dfs[-1], "carries") == 0
