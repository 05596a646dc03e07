"""Tests for physical plan properties that determine whether the jobs scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark import storage
from hashmark.operators.conform import conform_to_schema
from hashmark.plans import feeds, inputs, lines, performance, props, quality
from hashmark.reports.closing import closing_lines
from hashmark.schemas import FACTS, LINES
from hashmark.session import run_concurrently, apply_session_defaults
from hashmark.warehouse.table import KeyedTable
from tests.builders import configured, make_fact, make_df


def get_physical_plan(df: DataFrame) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        quality.load_metrics,
        lines.moneyline_arbitrage,
        lines.steam_moves,
        props.fuzzy_prop_names,
        props.props_with_game_lines,
        props.teammate_prop_correlation,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, small_data, job):
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop",
        get_physical_plan(job(spark, small_data)),
    )


def test_season_filter_pushdown_and_column_pruning_apply_to_every_scan(
    spark, small_data
):
    plan = get_physical_plan(feeds.resolve_player_ids(spark, small_data))
    pushed_filters = re.findall(r"PushedFilters: (.*?), ReadSchema", plan)
    assert len(pushed_filters) == 3
    assert all("In(season, [2015,2016,2017])" in filters for filters in pushed_filters)
    assert "passing_yards" not in plan


def test_odds_documents_are_shuffled_and_parsed_once(spark, small_data):
    plan = get_physical_plan(feeds.pair_over_under(spark, small_data))
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 1)


def test_props_load_does_not_shuffle_raw_response_bodies(spark, small_data):
    props_df = inputs.batches(spark, small_data, inputs.DEFAULT_RUN).props
    plan = spark._jvm.PythonSQLUtils.explainString(
        props_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "body#" in columns for columns in exchange_inputs
    )


def test_leaderboards_apply_group_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(performance.season_leaderboards(spark, small_data)),
    )


def test_reading_selected_weeks_prunes_other_partitions(spark, root):
    table = KeyedTable(root, FACTS)
    table.stage_insert(
        make_df(spark, [make_fact(), make_fact(week=2)], FACTS.columns)
    ).publish()
    assert [
        path.split("/")[-2] for path in table.read([(2024, 2), (2024, 3)]).inputFiles()
    ] == ["week=2"]


def test_skew_join_splits_hot_game_when_calendar_is_too_large_to_broadcast(spark):
    quotes_df = spark.range(60_000, numPartitions=8).selectExpr(
        "string(IF(id < 20000 OR id % 2 = 0, 0, id DIV 20)) AS game_id",
        "'A' AS book",
        "timestamp_seconds(id) AS line_timestamp",
    )
    games_df = quotes_df.groupBy("game_id").agg(
        F.max("line_timestamp").alias("kickoff")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        closing_df = closing_lines(
            conform_to_schema(quotes_df, LINES.columns), games_df
        )
        closing_df.collect()
        assert "skew=true" in get_physical_plan(closing_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in storage.materialize(spark.range(3), "test").inputFiles()[0]
    )


def test_release_deletes_only_scratch_files_from_current_run(spark, root):
    scratch_df = storage.materialize(spark.range(3), "test")
    output_df = storage.write_and_reload(spark.range(3), root)
    files = [
        storage.Location(spark, df.inputFiles()[0]) for df in (scratch_df, output_df)
    ]
    storage.release(scratch_df)
    storage.release(output_df)
    assert [file.exists() for file in files] == [False, True]


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(cluster_session, "test")


def test_session_defaults_preserve_user_settings(spark):
    with configured(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}):
        assert (
            apply_session_defaults(spark).conf.get(
                "spark.sql.adaptive.forceOptimizeSkewedJoin"
            )
            == "false"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
