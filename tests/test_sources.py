"""Tests for reading feeds. The malformed JSON is synthetic test data."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hashmark import Feeds
from hashmark.sources import layouts
from hashmark.sources.feeds import read_stats_variants
from hashmark.sources.odds_documents import (
    explode_events,
    parse_fetches,
    parse_polls,
    explode_outcomes,
    quarantine_malformed,
)
from hashmark.transforms.lines import clean_quotes
from tests.builders import (
    BASE_TIME,
    make_event,
    make_feed_table,
    make_event_odds,
    make_df,
    write_feeds,
    make_event_listing,
    values,
)

LEGACY_STATS_SCHEMA = "stat_seq long, season long, week long, player_team string, opponent string, player string, carries string"


def test_first_matching_column_alias_is_used_for_entire_feed(spark):
    feed_df = make_df(
        spark,
        [(1, 2024, 1, "OLD", "LV", "A.", " 7", None)],
        f"{LEGACY_STATS_SCHEMA}, recent_team string",
    )
    result_df = layouts.bind_stats(feed_df)
    assert values(
        result_df, "team", "player_name", "carries", "rushing_tds", "total_touchdowns"
    ) == [(None, "A.", 7, None, 0)]


@pytest.mark.parametrize(
    ("dropped", "missing"),
    [("player_team", "team"), ("opponent", "opponent"), ("player", "player_name")],
)
def test_stats_without_required_column_raise_missing_column_error(
    spark, dropped, missing
):
    feed_df = make_df(spark, [], LEGACY_STATS_SCHEMA).withColumnRenamed(
        dropped, dropped.upper()
    )
    with pytest.raises(layouts.MissingColumnError, match=f"no {missing} column"):
        layouts.bind_stats(feed_df)


def test_invalid_schema_variant_is_reported_and_valid_variants_are_read(
    spark, tmp_path
):
    feed_df = make_df(spark, [(1, 2024, 1, "KC", "LV", "Al", "7")], LEGACY_STATS_SCHEMA)
    feed_df.write.parquet(f"{tmp_path}/old")
    feed_df.drop("player_team").write.parquet(f"{tmp_path}/broken")
    stats_df, rejected = read_stats_variants(
        spark, {name: f"{tmp_path}/{name}" for name in ("old", "broken")}
    )
    assert values(stats_df, "layout", "team") == [("old", "KC")]
    assert rejected == {"broken": "team"}


def test_lines_are_read_from_first_available_provider(spark, tmp_path):
    assert values(Feeds(spark, str(tmp_path)).lines) == []

    fallback_schema = "line_seq long, WEEK int, Book string, Spread_Closing double, spread string, Timestamp timestamp"
    make_df(spark, [(1, 3, "fd", -2.5, "0", BASE_TIME)], fallback_schema).write.parquet(
        f"{tmp_path}/lines.parquet"
    )
    (tmp_path / "betting_lines.parquet").mkdir()
    quotes_df = clean_quotes(Feeds(spark, str(tmp_path)).lines)
    assert values(
        quotes_df, "week", "book", "spread_close", "total_close", "line_timestamp"
    ) == [(3, "FanDuel", -2.5, None, BASE_TIME)]

    make_df(spark, [(9,)], "line_seq long").write.mode("append").parquet(
        f"{tmp_path}/betting_lines.parquet"
    )
    assert values(Feeds(spark, str(tmp_path)).lines, "line_seq") == [9]


def test_feed_without_sequence_column_is_ordered_by_file_then_row(spark, tmp_path):
    (tmp_path / "team_desc.parquet").mkdir()
    for filename, codes in {"2024.parquet": ["C"], "2023.parquet": ["B", "A"]}.items():
        pq.write_table(
            pa.table({"team_abbr": codes}), tmp_path / "team_desc.parquet" / filename
        )
    assert [
        code
        for _, code in values(
            Feeds(spark, str(tmp_path)).teams, "team_seq", "team_abbr"
        )
    ] == ["B", "A", "C"]


def test_missing_optional_feeds_read_as_empty(spark, tmp_path):
    feeds = Feeds(spark, str(tmp_path))
    assert [df.count() for df in (feeds.teams, feeds.polls, feeds.fetches)] == [0, 0, 0]
    assert feeds.fallback_aliases.count() == 68


def test_events_are_parsed_only_from_valid_json_arrays(spark, tmp_path):
    payload = json.dumps([make_event(), make_event(id="e2")])
    malformed = [
        None,
        "",
        "[",
        "<html></html>",
        json.dumps(make_event()),
        payload[:-1],
        payload[:-20],
        payload + "]",
        payload + " x",
    ]
    malformed += [
        payload + payload,
        payload + "}",
        payload.replace('"', "'"),
        payload.replace("}]", "},]"),
        "null",
    ]
    malformed += [
        payload + ',"error":"cut"',
        f"{payload},{payload}",
        "[1],[2]",
        payload + ",null",
        '[{"id": NaN}]',
    ]
    valid = [
        "[]",
        json.dumps([None, make_event(id="é\n", commence_time="soon"), {}], indent=1)
        + "\n",
    ]
    polls_df = write_feeds(
        spark, tmp_path, event_listings=[{"body": body} for body in malformed + valid]
    ).polls

    responses = quarantine_malformed(parse_polls(polls_df.union(polls_df)), "polls")
    assert responses.broken_count == len(malformed)
    assert set(values(responses.broken, "body")) == set(malformed)
    assert values(
        explode_events(responses.sound), "event_pos", "event_id", "commence_ts"
    ) == [
        (1, "é\n", None),
        (2, None, None),
    ]


def test_type_mismatch_does_not_mark_response_as_malformed(spark, tmp_path):
    bodies = [
        make_event_odds(("Over", "Al", "high", -110)),
        {"body": '{"bookmakers": 3}'},
        {"body": '{"bookmakers": 3'},
    ]
    feeds = write_feeds(
        spark,
        tmp_path,
        event_odds=bodies,
        event_listings=[
            make_event_listing(make_event(id={"a": 1})),
            {"body": "[1, 2]"},
        ],
    )
    parsed_df = parse_fetches(feeds.fetches)
    assert values(parsed_df, "fetch_id", "is_broken") == [
        (0, False),
        (1, False),
        (2, True),
    ]
    assert values(explode_outcomes(parsed_df), "line_value", "price") == [(None, -110)]
    assert values(parse_polls(feeds.polls), "is_broken") == [False, False]


def test_explode_outcomes_extracts_players_and_sides(spark, tmp_path):
    outcomes = [
        ("OVER", "Al", 1.5, -110.5),
        ("Glover", "", None, 100),
        ("Yes", " Bo", 2, None),
        (None, None, 3, 1),
    ]
    no_outcome_bodies = [
        '{"bookmakers": null}',
        '{"bookmakers": [{"markets": []}, null]}',
        '{"message": "quota"}',
    ]
    fetches_df = write_feeds(
        spark,
        tmp_path,
        event_odds=[
            make_event_odds(*outcomes, title=None),
            *({"body": body} for body in no_outcome_bodies),
        ],
    ).fetches
    result_df = explode_outcomes(parse_fetches(fetches_df))
    assert values(
        result_df,
        "outcome_pos",
        "book",
        "player_name",
        "line_value",
        "price",
        "is_over",
        "is_under",
    ) == [
        (0, "", "Al", 1.5, -110.5, True, False),
        (1, "", "Glover", None, 100, True, False),
        (2, "", " Bo", 2, None, False, False),
        (3, "", "", 3, 1, False, False),
    ]


def test_trailing_content_and_infinity_mark_document_as_malformed(spark, tmp_path):
    valid_body = make_event_odds(("Over", "Al", 1.5, -110))["body"]
    bodies = [
        valid_body + ',"error":"cut"',
        valid_body + ",{}",
        valid_body.replace("1.5", "Infinity"),
    ]
    parsed_df = parse_fetches(
        write_feeds(
            spark, tmp_path, event_odds=[{"body": body} for body in bodies]
        ).fetches
    )
    assert values(parsed_df, "is_broken") == [True] * 3
    assert values(explode_outcomes(parsed_df)) == []


@pytest.mark.parametrize("numbered", [True, False])
@pytest.mark.parametrize(
    ("name", "feed", "column", "old_name"),
    [
        ("weekly_stats", "stats", "team", "player_team"),
        ("schedules", "schedule", "gameday", "game_date"),
        ("betting_lines", "lines", "book", "SportsBook"),
    ],
)
def test_column_aliases_are_resolved_per_file(
    spark, tmp_path, name, feed, column, old_name, numbered
):
    feed_table = make_feed_table(
        name, [{column: "old"}, {column: "new"}, {column: None}]
    )
    sequence_col = feed_table.column_names[0]
    feed_table = feed_table if numbered else feed_table.drop_columns(sequence_col)
    file_tables = (
        feed_table[:1].rename_columns({column: old_name}),
        feed_table[1:2],
        feed_table[2:].append_column(old_name, [["no fallback"]]),
    )
    (tmp_path / f"{name}.parquet").mkdir()
    for i, table in enumerate(file_tables):
        pq.write_table(table, tmp_path / f"{name}.parquet" / f"[{i}] 100%.parquet")
    actual = values(getattr(Feeds(spark, str(tmp_path)), feed), sequence_col, column)
    assert [value for _, value in actual] == ["old", "new", None]


def test_feed_read_fails_if_any_file_lacks_required_column(spark, tmp_path):
    (tmp_path / "weekly_stats.parquet").mkdir()
    feed_table = make_feed_table("weekly_stats", [{}])
    for filename, table in {
        "a.parquet": feed_table,
        "b.parquet": feed_table.drop_columns("team"),
    }.items():
        pq.write_table(table, tmp_path / "weekly_stats.parquet" / filename)
    with pytest.raises(layouts.MissingColumnError, match="no team column"):
        Feeds(spark, str(tmp_path)).stats.count()
    with pytest.raises(ValueError, match="different layouts"):
        Feeds(spark, str(tmp_path)).sole_schema("weekly_stats")
