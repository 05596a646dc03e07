"""Helpers for counting how often a query plan shuffles a column."""

import re

from pyspark.sql import DataFrame

from hashmark.warehouse.table import KeyedTable

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def count_shuffles(df: DataFrame, *columns: str) -> int:
    """Count the shuffles whose input includes all of ``columns``."""
    return sum(
        set(columns) <= shuffle_columns for shuffle_columns in get_shuffle_columns(df)
    )


def capture_staged_dfs(monkeypatch) -> list[DataFrame]:
    """Patch ``KeyedTable._stage`` and return a list that records each DataFrame staged afterwards."""
    staged_dfs, original_stage = [], KeyedTable._stage

    def capture_and_stage(table, rows, replaces):
        staged_dfs.append(rows)
        return original_stage(table, rows, replaces)

    monkeypatch.setattr(KeyedTable, "_stage", capture_and_stage)
    return staged_dfs
