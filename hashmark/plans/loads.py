"""Load jobs for the whole warehouse and for individual tables. Each returns the post-load state."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.operators.keyed import union_by_name
from hashmark.plans.inputs import (
    DEFAULT_RUN,
    batches,
    copy_table_to_scratch,
    copied_warehouse,
    empty_table,
)
from hashmark.reports.integrity import table_summary
from hashmark.schemas import (
    FACTS,
    LINES,
    PLAYERS,
    PROPS,
    STAR_SCHEMA,
    TEAMS,
    TIME_SLOTS,
    TableSpec,
)
from hashmark.session import run_concurrently
from hashmark.settings import LoadMode, LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.sources.snapshot import Snapshot
from hashmark.storage import scratch_folder
from hashmark.warehouse.catalog import restore_table
from hashmark.warehouse.load import WarehouseLoad, repair_surrogate_ids, run_load
from hashmark.warehouse.table import StagedChange


def warehouse_full_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Rebuild the configured seasons of all six tables, and summarise the warehouse."""
    return _load_warehouse(spark, data_dir, replace(settings, mode=LoadMode.REPLACE))


def warehouse_append_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Append new facts, lines and props, refresh the dimensions, and summarise the warehouse."""
    return _load_warehouse(spark, data_dir, replace(settings, mode=LoadMode.APPEND))


def warehouse_daily_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Reload facts for recent weeks, append new lines and props, and summarise the warehouse."""
    return _load_warehouse(spark, data_dir, replace(settings, mode=LoadMode.DAILY))


def warehouse_daily_append_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Run an insert-only load of recent weeks' facts and new lines and props, and summarise the warehouse."""
    return _load_warehouse(
        spark, data_dir, replace(settings, mode=LoadMode.DAILY_APPEND)
    )


def warehouse_current_roster_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Rebuild the configured seasons with facts for current players only, and summarise the warehouse."""
    return warehouse_full_load(
        spark, data_dir, replace(settings, current_roster_only=True)
    )


def player_facts_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Populate an empty fact table from statistics, schedules and rosters."""
    load = WarehouseLoad(batches(spark, data_dir, settings))
    return _publish_and_read(load.stage_facts(empty_table(spark, FACTS))).drop(
        "load_ts"
    )


def current_roster_facts_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Populate an empty fact table with only the players on a current roster."""
    return player_facts_load(
        spark, data_dir, replace(settings, current_roster_only=True)
    )


def game_lines_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Populate an empty game lines table from the provider's quotes."""
    return _publish_and_read(
        WarehouseLoad(batches(spark, data_dir, settings)).stage_lines(
            empty_table(spark, LINES)
        )
    ).drop("load_ts")


def player_props_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Populate an empty player props table with over/under pairs from the odds API responses."""
    return _publish_and_read(
        WarehouseLoad(batches(spark, data_dir, settings)).stage_props(
            empty_table(spark, PROPS)
        )
    ).drop("load_ts")


def insert_new_facts(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Insert facts with new keys, leaving existing rows unchanged."""
    return _load_stored_facts(spark, data_dir, replace(settings, mode=LoadMode.APPEND))


def replace_fact_seasons(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the configured seasons in the fact table to apply corrections."""
    return _load_stored_facts(spark, data_dir, replace(settings, mode=LoadMode.REPLACE))


def refresh_recent_weeks(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Overwrite only the latest season's recent weeks in the fact table."""
    return _load_stored_facts(spark, data_dir, replace(settings, mode=LoadMode.DAILY))


def insert_new_lines(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Insert new quotes into the game lines table."""
    load = WarehouseLoad(
        batches(spark, data_dir, replace(settings, mode=LoadMode.APPEND))
    )
    return _publish_and_read(
        load.stage_lines(copy_table_to_scratch(spark, data_dir, LINES))
    )


def insert_new_props(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Insert new snapshots and alternate lines into the player props table."""
    load = WarehouseLoad(
        batches(spark, data_dir, replace(settings, mode=LoadMode.APPEND))
    )
    return _publish_and_read(
        load.stage_props(copy_table_to_scratch(spark, data_dir, PROPS))
    )


def player_dimension_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Upsert the player dimension from the latest statistics and then from the rosters."""
    load = WarehouseLoad(batches(spark, data_dir, settings))
    return _publish_and_read(
        load.stage_players(
            copy_table_to_scratch(spark, data_dir, PLAYERS), with_facts=False
        )
    )


def current_roster_players(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Upsert the player dimension from the current rosters so that it reflects current teams."""
    load = WarehouseLoad(batches(spark, data_dir, settings))
    return _publish_and_read(
        load.stage_current_players(copy_table_to_scratch(spark, data_dir, PLAYERS))
    )


def reference_dimensions_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Load the team and time slot dimensions, and return the members of both."""
    load = WarehouseLoad(batches(spark, data_dir, settings))
    teams, slots = run_concurrently(
        spark,
        lambda: _publish_and_read(load.stage_teams(empty_table(spark, TEAMS))),
        lambda: _publish_and_read(
            load.stage_time_slots(empty_table(spark, TIME_SLOTS))
        ),
    )
    return union_by_name(
        teams.selectExpr(
            f"'{TEAMS.name}' AS table_name",
            "team_abbr AS member_key",
            "team_name AS member_name",
        ),
        slots.selectExpr(
            f"'{TIME_SLOTS.name}' AS table_name",
            "string(timeslot_key) AS member_key",
            "time_slot AS member_name",
        ),
    )


def backfill_legacy_ids(
    spark: SparkSession, data_dir: str, settings: LoadSettings = DEFAULT_RUN
) -> DataFrame:
    """Replace surrogate ids in stored facts with newly available roster ids, and add those players."""
    load = WarehouseLoad(batches(spark, data_dir, settings).with_stored("identities"))

    def repair_facts() -> DataFrame:
        facts = restore_table(
            Snapshot(spark, data_dir), scratch_folder(spark, "tables"), FACTS
        )
        load.record(repaired_weeks=repair_surrogate_ids(facts, load.batches.identities))
        return facts.read()

    def add_players() -> None:
        load.stage_roster_players(
            copy_table_to_scratch(spark, data_dir, PLAYERS)
        ).publish()

    repaired, _ = run_concurrently(spark, repair_facts, add_players)
    return repaired


class _MarkedSnapshot(Snapshot):
    """A snapshot that flags existing rows with ``was_stored``, as neither key nor load time distinguishes them from new ones."""

    def as_stored(self, spec: TableSpec) -> DataFrame:
        return super().as_stored(spec).withColumn("was_stored", F.lit(True))


def _load_warehouse(
    spark: SparkSession, data_dir: str, settings: LoadSettings
) -> DataFrame:
    with copied_warehouse(_MarkedSnapshot(spark, data_dir)) as warehouse:
        run_load(Feeds(spark, data_dir), warehouse, settings)
        return table_summary(
            {spec.name: warehouse.table(spec).read() for spec in STAR_SCHEMA},
            F.isnull("was_stored"),
        )


def _load_stored_facts(
    spark: SparkSession, data_dir: str, settings: LoadSettings
) -> DataFrame:
    table, load = run_concurrently(
        spark,
        lambda: copy_table_to_scratch(spark, data_dir, FACTS),
        lambda: WarehouseLoad(batches(spark, data_dir, settings)),
    )
    return _publish_and_read(load.stage_facts(table))


def _publish_and_read(change: StagedChange) -> DataFrame:
    change.publish()
    return change.table.read()
