"""Alerts on large moves of a player prop's main line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.keyed import union_by_name
from hashmark.operators.sequences import with_previous
from hashmark.reports.prop_lines import SNAPSHOT_KEY, main_lines
from hashmark.schemas import OFFER_KEY, typed
from hashmark.streaming.job import StreamingJob, cached, publish_once
from hashmark.streaming.quotes import game_week_table_spec, game_week
from hashmark.warehouse.table import KeyedTable

LATEST_MAIN_LINES = game_week_table_spec(
    "latest_main_lines",
    {**typed("string", *OFFER_KEY), "ts": "timestamp", "line_value": "double"},
    key=OFFER_KEY,
)


def detect_large_moves(lines_df: DataFrame) -> DataFrame:
    """Return main lines that moved by at least 10% from the previous line for the same offer."""
    timestamped_df = lines_df.withColumn("at", F.unix_micros("ts"))
    return (
        with_previous(
            timestamped_df,
            OFFER_KEY,
            ["at"],
            {"previous_ts": F.col("ts"), "previous_line": F.col("line_value")},
        )
        .filter(
            "line_value <> previous_line AND 10 * abs(line_value - previous_line) >= abs(previous_line)"
        )
        .drop("at")
    )


class PropMoveAlerts(StreamingJob):
    """Appends each alert exactly once. Props must arrive in time order, with no snapshot split across batches.

    A separate state table holds the latest main line per offer. It is updated after the alerts are
    published, so a batch retried before that update still reads the same previous lines.
    """

    spec = game_week_table_spec(
        "prop_move_alerts",
        {
            **typed("string", *OFFER_KEY),
            **typed("timestamp", "ts", "previous_ts"),
            **typed("double", "line_value", "previous_line"),
        },
        key=SNAPSHOT_KEY,
    )

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = KeyedTable.for_writing(self.root, LATEST_MAIN_LINES)
        with cached(
            main_lines(batch_df).select(*SNAPSHOT_KEY, "line_value", game_week())
        ) as incoming_df:
            partitions = state_table.partitions_of(incoming_df)
            lines_df = union_by_name(state_table.read(partitions), incoming_df)
            latest_df = lines_df.groupBy("game_week", *OFFER_KEY).agg(
                F.max("ts").alias("ts"),
                F.max_by("line_value", "ts").alias("line_value"),
            )
            publish_once(
                self.table,
                batch_id,
                lambda: self.table.stage_append(detect_large_moves(lines_df)),
            )
            publish_once(
                state_table,
                batch_id,
                lambda: state_table.stage_overwrite(latest_df, partitions),
            )
