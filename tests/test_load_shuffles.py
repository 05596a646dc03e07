"""Tests for the number of times a load shuffles wide rows."""

from hashmark.schemas import FACTS, PROPS
from hashmark.transforms.batches import Batches
from hashmark.warehouse.load import WarehouseLoad, repair_surrogate_ids
from hashmark.warehouse.table import KeyedTable
from tests.builders import (
    LOAD_SETTINGS,
    configured,
    make_fact,
    make_event_odds,
    make_df,
    write_feeds,
    make_event_listing,
    make_prop,
    values,
)
from tests.shuffles import NO_BROADCAST_CONF, count_shuffles, capture_staged_dfs


def test_insert_shuffles_rows_once(spark, root, monkeypatch):
    table = KeyedTable(root, PROPS)
    table.stage_insert(
        make_df(
            spark, [make_prop(season=None), make_prop(line_value=0.0)], PROPS.columns
        )
    ).publish()
    batch = [
        make_prop(line_value=line, over_odds=150) for line in (None, -0.0, 2.5)
    ] + [make_prop(book=None)] * 2
    staged_dfs = capture_staged_dfs(monkeypatch)
    with configured(spark, NO_BROADCAST_CONF):
        change = table.stage_insert(make_df(spark, batch, PROPS.columns))
        assert count_shuffles(staged_dfs[0], "over_odds") == 1
    assert change.audit() == (1, 2)
    change.publish()
    assert values(table.read(), "line_value", "over_odds") == [
        (None, -110),
        (0.0, -110),
        (2.5, 150),
    ]


def test_player_name_selection_adds_no_fact_shuffle(spark, root, tmp_path, monkeypatch):
    stats = [
        dict(player_name="Al", carries=1.0),
        dict(player_name="Alf", carries=2.0),
        dict(player_name=None),
    ]
    load = WarehouseLoad(
        Batches(
            write_feeds(spark, tmp_path / "feeds", weekly_stats=stats), LOAD_SETTINGS
        )
    )
    staged_dfs = capture_staged_dfs(monkeypatch)
    change = load.stage_facts(KeyedTable(root, FACTS))
    assert count_shuffles(staged_dfs[0]) == 1
    assert values(change.accepted(), "player_name", "carries_avg") == [("Alf", 2.0)]


def test_flattened_outcomes_are_not_shuffled(spark, tmp_path):
    feeds = write_feeds(
        spark,
        tmp_path / "feeds",
        event_listings=[make_event_listing()],
        event_odds=[make_event_odds(("Over", "Al", 1.5, -110))],
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert count_shuffles(Batches(feeds, LOAD_SETTINGS).props, "player_name") == 0


def test_surrogate_id_repair_does_not_shuffle_rows_with_real_ids(
    spark, root, monkeypatch
):
    table = KeyedTable(root, FACTS)
    existing_facts = [
        make_fact(carries_avg=1.0),
        make_fact(player_id="legacy_1"),
        make_fact(player_id="legacy_2", player_name="Bo"),
    ]
    table.stage_insert(make_df(spark, existing_facts, FACTS.columns)).publish()
    identities_df = make_df(
        spark,
        [("al|KC|QB", "p1"), ("bo|KC|QB", "p2")],
        "identity_key string, player_id string",
    )
    staged_dfs = capture_staged_dfs(monkeypatch)
    assert repair_surrogate_ids(table, identities_df) == 1
    assert staged_dfs[0]._jdf.queryExecution().optimizedPlan().nodeName() == "Union"
    assert values(table.read(), "player_id", "carries_avg") == [
        ("p1", 1.0),
        ("p2", None),
    ]
