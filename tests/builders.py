"""Builders for small test inputs. All players, games and odds are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark import Feeds, LoadSettings
from hashmark.schemas import Columns, ddl
from hashmark.sources import layouts
from hashmark.sources.odds_documents import FETCH_SCHEMA, POLL_SCHEMA

BASE_TIME = datetime(2024, 9, 8, 12, tzinfo=timezone.utc)
LOAD_SETTINGS = LoadSettings(
    seasons=(2023, 2024), run_time=datetime(2024, 12, 1, tzinfo=timezone.utc)
)

# Schema and default column values for each feed.
FEEDS = {
    "weekly_stats": (
        layouts.STATS_SCHEMA,
        dict(
            player_id="p1",
            player_name="Al",
            position="QB",
            team="KC",
            opponent="LV",
            season=2024,
            week=1,
        ),
    ),
    "schedules": (
        layouts.SCHEDULE_SCHEMA,
        dict(
            season=2024,
            week=1,
            home_team="KC",
            away_team="LV",
            gameday="2024-09-08 20:20",
        ),
    ),
    "rosters": (
        layouts.ROSTER_SCHEMA,
        dict(season=2024, player_id="p1", player_name="Al", team="KC", position="QB"),
    ),
    "team_desc": (layouts.TEAM_SCHEMA, {}),
    "betting_lines": (
        layouts.LINE_SCHEMA,
        dict(
            season=2024,
            week=1,
            home_team="KC",
            away_team="LV",
            book="DK",
            line_timestamp="2024-09-08T12:00Z",
        ),
    ),
    "event_listings": (POLL_SCHEMA, dict(snapshot_ts=BASE_TIME)),
    "event_odds": (FETCH_SCHEMA, dict(poll_id=0, event_id="e1", fetched_ts=BASE_TIME)),
}


def at_minute(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_arrow_table(
    rows: Iterable[Mapping | tuple], schema: Columns | str
) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else ddl(schema))
    )
    return pa.Table.from_pylist(
        [
            dict(zip(arrow_schema.names, row)) if isinstance(row, tuple) else row
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: Columns | str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema),
        schema if isinstance(schema, str) else ddl(schema),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples (nulls first), or as scalars for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_rows = sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def make_feed_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table for a feed, filling in defaults. The first column defaults to the row index."""
    schema, defaults = FEEDS[name]
    return make_arrow_table(
        [
            {next(iter(schema)): index, **defaults, **row}
            for index, row in enumerate(rows)
        ],
        schema,
    )


def write_feeds(spark: SparkSession, folder: Path, **feeds: Iterable[Mapping]) -> Feeds:
    folder.mkdir(exist_ok=True)
    for name, rows in {
        "weekly_stats": [],
        "schedules": [{}],
        "rosters": [],
        **feeds,
    }.items():
        pq.write_table(make_feed_table(name, rows), folder / f"{name}.parquet")
    return Feeds(spark, str(folder))


def make_event(**fields) -> dict:
    return {
        "id": "e1",
        "commence_time": "2024-09-08T20:20Z",
        "home_team": "Kansas City",
        "away_team": "Las Vegas",
        **fields,
    }


def make_event_listing(*events: dict, **fields) -> dict:
    return {"body": json.dumps(events or [make_event()]), **fields}


def make_event_odds(
    *outcomes: tuple, title: str = "FanDuel", market: str = "player_pass_yds", **fields
) -> dict:
    """Build an event odds row from (name, description, point, price) outcome tuples."""
    outcome_dicts = [
        dict(zip(("name", "description", "point", "price"), outcome))
        for outcome in outcomes
    ]
    return {
        "body": json.dumps(
            {
                "bookmakers": [
                    {
                        "title": title,
                        "markets": [{"key": market, "outcomes": outcome_dicts}],
                    }
                ]
            }
        ),
        **fields,
    }


def make_fact(**fields) -> dict:
    defaults = dict(
        game_id="2024_01_KC_LV",
        season=2024,
        week=1,
        team_abbr="KC",
        opponent_abbr="LV",
        time_slot="Sunday Night",
    )
    return {
        **defaults,
        "player_id": "p1",
        "player_name": "Al",
        "position": "QB",
        **fields,
    }


def make_line(minute: float = 0, **fields) -> dict:
    return {
        "game_id": "2024_01_KC_LV",
        "season": 2024,
        "week": 1,
        "book": "DraftKings",
        "line_timestamp": at_minute(minute),
        **fields,
    }


def make_prop(minute: float = 0, **fields) -> dict:
    defaults = dict(
        game_id="2024_01_KC_LV",
        season=2024,
        week=1,
        book="FanDuel",
        player_name="Al",
        market="player_pass_yds",
    )
    return {
        **defaults,
        "over_odds": -110,
        "under_odds": -110,
        "ts": at_minute(minute),
        **fields,
    }


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
