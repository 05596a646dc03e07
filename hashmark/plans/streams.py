"""Streaming job entry points. Each replays stored input in micro-batches and returns the final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.plans.inputs import DEFAULT_RUN, batches
from hashmark.reports.closing import QUOTED_VALUES
from hashmark.schemas import PROPS
from hashmark.session import run_concurrently
from hashmark.settings import LoadSettings
from hashmark.sources.snapshot import Snapshot
from hashmark.storage import scratch_folder
from hashmark.streaming.alerts import PropMoveAlerts
from hashmark.streaming.odds import LiveLines, LiveProps
from hashmark.streaming.quotes import HourlyBars, LineBoard, QuoteSessions
from hashmark.streaming.replay import ReplaySource, replay
from hashmark.streaming.statistics import (
    RUNNING_TOTALS,
    LiveFacts,
    LivePlayers,
    StatisticsJob,
)


def stream_game_lines_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Load game lines as feed files arrive, keeping the first quote per key."""
    inputs = batches(spark, data_dir, settings)
    job, quotes_source = run_concurrently(
        spark,
        lambda: LiveLines(scratch_folder(spark, "stream"), inputs),
        lambda: ReplaySource(inputs.feeds.lines, F.col("line_seq")),
    )
    return replay(job, quotes_source).drop("load_ts")


def stream_player_props_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Load player props from the poll and fetch streams, regardless of arrival order."""
    inputs = batches(spark, data_dir, settings)
    job, polls_source, fetches_source = run_concurrently(
        spark,
        lambda: LiveProps(scratch_folder(spark, "stream"), inputs),
        lambda: ReplaySource(inputs.feeds.polls, F.unix_micros("snapshot_ts")),
        lambda: ReplaySource(inputs.feeds.fetches, F.unix_micros("fetched_ts")),
    )
    return replay(job, polls_source, fetches_source).drop("fetch_id")


def stream_player_facts(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Incrementally update the fact table as statistics, late rows and corrections arrive."""
    return _replay_statistics(spark, data_dir, settings, LiveFacts).drop(
        *RUNNING_TOTALS
    )


def stream_player_dimension(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Maintain each player's latest name, position and team as statistics arrive."""
    return _replay_statistics(spark, data_dir, settings, LivePlayers).drop(
        "stat_seq", "bucket"
    )


def stream_line_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each book's current spread, total and moneylines per game."""
    board = replay(
        LineBoard(scratch_folder(spark, "stream")),
        _lines_replay_source(spark, data_dir),
    )
    return board.select("game_id", "book", "quotes", "last_quote_ts", *QUOTED_VALUES)


def stream_hourly_line_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly open-high-low-close (OHLC) spread bars for charts."""
    bars = replay(
        HourlyBars(scratch_folder(spark, "stream")),
        _lines_replay_source(spark, data_dir),
    )
    return bars.drop("first_ts", "last_ts", "game_week")


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each game's quotes to detect bursts of activity, which often follow news."""
    sessions = replay(
        QuoteSessions(scratch_folder(spark, "stream")),
        _lines_replay_source(spark, data_dir),
    )
    return sessions.drop("book_names", "game_week")


def stream_prop_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a prop's main line moves by 10% or more."""
    props_source = ReplaySource(
        Snapshot(spark, data_dir).props.select(*PROPS.key, "over_odds", "under_odds"),
        F.unix_micros("ts"),
    )
    return replay(PropMoveAlerts(scratch_folder(spark, "stream")), props_source).drop(
        "game_week"
    )


def _lines_replay_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(Snapshot(spark, data_dir).lines, F.unix_micros("load_ts"))


def _replay_statistics(
    spark: SparkSession,
    data_dir: str,
    settings: LoadSettings,
    job_type: type[StatisticsJob],
) -> DataFrame:
    inputs = batches(spark, data_dir, settings)
    job, stats_source = run_concurrently(
        spark,
        lambda: job_type(scratch_folder(spark, "stream"), inputs),
        lambda: ReplaySource(inputs.feeds.stats, F.col("stat_seq")),
    )
    return replay(job, stats_source)
