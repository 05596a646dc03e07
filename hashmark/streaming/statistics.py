"""Incremental updates to facts and players from a stream of weekly statistics that may arrive out of order."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.keyed import last_per_key
from hashmark.schemas import AVERAGED_MEASURES, FACTS, PLAYERS, typed
from hashmark.sources.layouts import bind_stats
from hashmark.storage import Location
from hashmark.streaming.job import SummaryJob
from hashmark.transforms.batches import Batches
from hashmark.transforms.dimensions import RECENCY_ORDER, player_records_from_stats
from hashmark.transforms.facts import (
    NAME_VARIANT_KEY,
    build_facts_from_averages,
    fact_inputs,
    filter_to_known_slots,
    assign_time_slots,
)
from hashmark.transforms.games import filter_seasons
from hashmark.transforms.identity import resolve_ids
from hashmark.warehouse.table import Partition, StagedChange

PLAYER_BUCKETS = 32
RUNNING_TOTALS = {
    **typed("double", *(f"{name}_sum" for name in AVERAGED_MEASURES)),
    **typed("bigint", *(f"{name}_count" for name in AVERAGED_MEASURES)),
}


class StatisticsJob(SummaryJob):
    """Consumes statistics in any supported schema. Schedules and rosters are read once at startup."""

    def __init__(self, root: Location, batches: Batches):
        super().__init__(root)
        self.batches = batches.with_stored("games", "identities")

    def identified(self, batch_df: DataFrame) -> DataFrame:
        stats_df = filter_seasons(bind_stats(batch_df), self.batches.settings.seasons)
        return self.batches.wanted_players(
            resolve_ids(stats_df, self.batches.identities)
        )


class LiveFacts(StatisticsJob):
    """Maintains the fact table with running sums and counts, so late rows can update the averages.

    Only the name variant that sorts highest keeps its totals, since a superseded variant can never
    be selected again.
    """

    spec = replace(
        FACTS.without("load_ts").with_columns(RUNNING_TOTALS),
        name="live_facts",
        bloom_filters=(),
    )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return fact_inputs(
            assign_time_slots(self.identified(batch_df), self.batches.games)
        ).selectExpr(
            *NAME_VARIANT_KEY,
            *(f"{name} AS {name}_sum" for name in AVERAGED_MEASURES),
            *(
                f"bigint({name} IS NOT NULL) AS {name}_count"
                for name in AVERAGED_MEASURES
            ),
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        totals_df = summaries_df.groupBy(*NAME_VARIANT_KEY).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in RUNNING_TOTALS)
        )
        avg_exprs = (
            f"try_divide({name}_sum, {name}_count) AS {name}_avg"
            for name in AVERAGED_MEASURES
        )
        return build_facts_from_averages(
            totals_df.selectExpr("*", *avg_exprs), self.batches.settings
        )

    def stage_combined(
        self, summaries_df: DataFrame, partitions: Sequence[Partition]
    ) -> StagedChange:
        """Stage the merged facts, reusing one shuffle for aggregation, name variant selection and file layout."""
        partitioned_df = self.table.in_key_ranges(
            summaries_df.select(*NAME_VARIANT_KEY, *RUNNING_TOTALS)
        )
        return self.table.stage_as_split(self.combine(partitioned_df), partitions)


class LivePlayers(StatisticsJob):
    """Tracks each player's latest name, position and team. Late rows from earlier weeks have no effect.

    Players are hash-partitioned into ``buckets``, and each batch rewrites only the affected buckets.
    The bucket count must not change for the lifetime of the table.
    """

    spec = replace(
        PLAYERS.with_columns(
            {**typed("int", "season", "week", "bucket"), "stat_seq": "bigint"}
        ),
        name="live_players",
        partition_by=("bucket",),
    )

    def __init__(self, root: Location, batches: Batches, buckets: int = PLAYER_BUCKETS):
        super().__init__(root, batches)
        self._buckets = buckets

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        players_df = player_records_from_stats(
            filter_to_known_slots(self.identified(batch_df), self.batches.games)
        )
        return players_df.withColumn(
            "bucket", F.pmod(F.xxhash64("player_id"), F.lit(self._buckets)).cast("int")
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return last_per_key(summaries_df, PLAYERS.key, *RECENCY_ORDER)
