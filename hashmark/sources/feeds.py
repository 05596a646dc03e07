"""Read source feeds from the landing zone."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.operators.conform import empty_frame
from hashmark.operators.keyed import lookup_join, union_by_name
from hashmark.schemas import Columns, ddl
from hashmark.session import apply_session_defaults, scale_shuffle_partitions
from hashmark.sources import layouts
from hashmark.sources.odds_documents import FETCH_SCHEMA, POLL_SCHEMA
from hashmark.sources.parquet_layouts import read_by_schema
from hashmark.sources.team_names import TEAM_CODES
from hashmark.storage import Location

log = logging.getLogger(__name__)

LINE_PROVIDERS = ("betting_lines", "lines")
ALIAS_SCHEMA = "alias_name string, team_abbr string"


class Feeds:
    """Reader for source feeds, each a Parquet file or directory at ``<root>/<name>.parquet``.

    Each feed is returned in its canonical schema with all seasons; a job's season filter is
    pushed down to the scan. Files with different schemas are conformed separately. Statistics,
    schedules and rosters are required. Other feeds read as empty when missing, but any other
    read error is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        line_providers: Sequence[str] = LINE_PROVIDERS,
    ):
        self.spark = apply_session_defaults(spark)
        self._root = Location(spark, root)
        self._line_providers = line_providers

    @cached_property
    def stats(self) -> DataFrame:
        return self._bound("weekly_stats", "stat_seq", layouts.bind_stats)

    @cached_property
    def schedule(self) -> DataFrame:
        return self._bound("schedules", "sched_seq", layouts.bind_schedule)

    @cached_property
    def rosters(self) -> DataFrame:
        return self._bound("rosters", "roster_seq", layouts.bind_rosters)

    @cached_property
    def teams(self) -> DataFrame:
        if not self._has("team_desc"):
            return empty_frame(self.spark, layouts.TEAM_SCHEMA)
        return self._bound("team_desc", "team_seq", layouts.bind_teams)

    @cached_property
    def line_provider(self) -> str:
        """The first provider with data files, falling back to the first configured provider."""
        return next(filter(self._has, self._line_providers), self._line_providers[0])

    @cached_property
    def lines(self) -> DataFrame:
        if not self._has(self.line_provider):
            return empty_frame(self.spark, layouts.LINE_SCHEMA)
        return self._bound(self.line_provider, "line_seq", layouts.bind_lines)

    @cached_property
    def fallback_aliases(self) -> DataFrame:
        """Manually maintained team aliases, or the built-in defaults if that feed is missing."""
        if self._has("fallback_aliases"):
            return self.spark.read.schema(ALIAS_SCHEMA).parquet(
                self._location("fallback_aliases").path
            )
        return self.spark.createDataFrame(list(TEAM_CODES.items()), ALIAS_SCHEMA)

    @cached_property
    def polls(self) -> DataFrame:
        """Raw odds service responses listing upcoming events."""
        return self._declared("event_listings", POLL_SCHEMA)

    @cached_property
    def fetches(self) -> DataFrame:
        """Raw odds service responses containing player odds."""
        return self._declared("event_odds", FETCH_SCHEMA)

    def raw(self, name: str) -> DataFrame:
        """Read a feed with its source column names, filling missing columns with nulls."""
        return union_by_name(*read_by_schema(self._location(name)))

    def sole_schema(self, name: str) -> StructType:
        """Return the feed's schema for a streaming read. Raise if its files have different schemas."""
        first_df, *other_dfs = read_by_schema(self._location(name))
        if any(dict(df.dtypes) != dict(first_df.dtypes) for df in other_dfs):
            raise ValueError(f"the files of the {name} feed have different layouts")
        return first_df.schema

    def with_raw_values(self, df: DataFrame, name: str, sequence_col: str) -> DataFrame:
        """Add a ``raw`` column with the source row from feed ``name`` as JSON, joined on ``sequence_col``."""
        if not self._has(name):
            return df.withColumn("raw", F.lit(None).cast("string"))
        raw_dfs = (
            feed.select(sequence_col, F.struct("*").alias("raw"))
            for feed in self._in_order(name, sequence_col)
        )
        raw_json = F.to_json("raw", {"ignoreNullFields": "false", "timeZone": "UTC"})
        return union_by_name(
            *(
                df.join(raw_df, sequence_col).withColumn("raw", raw_json)
                for raw_df in raw_dfs
            )
        )

    def _bound(
        self, name: str, sequence_col: str, conform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        feeds = self._in_order(name, sequence_col)
        scale_shuffle_partitions(self.spark, self._location(name).size())
        return union_by_name(*map(conform, feeds))

    def _in_order(self, name: str, sequence_col: str) -> list[DataFrame]:
        """Read one DataFrame per schema. If none has ``sequence_col``, derive it from file path and row index."""
        feeds = read_by_schema(self._location(name))
        if any(sequence_col in feed.columns for feed in feeds):
            return feeds
        metadata_exprs = (
            "_metadata.file_path AS landed_file",
            "_metadata.row_index AS landed_row",
        )
        feeds = [feed.selectExpr("*", *metadata_exprs) for feed in feeds]
        files = union_by_name(
            *(feed.select("landed_file") for feed in feeds)
        ).distinct()
        numbered_files = files.withColumn(
            "file_number", F.row_number().over(Window.orderBy("landed_file"))
        )
        return [
            lookup_join(feed, numbered_files, ["landed_file"]).selectExpr(
                f"shiftleft(bigint(file_number), 32) + landed_row AS {sequence_col}",
                "* EXCEPT (landed_file, landed_row, file_number)",
            )
            for feed in feeds
        ]

    def _location(self, name: str) -> Location:
        return self._root / f"{name}.parquet"

    def _has(self, name: str) -> bool:
        return self._location(name).has_data()

    def _declared(self, name: str, schema: Columns) -> DataFrame:
        if not self._has(name):
            return empty_frame(self.spark, schema)
        scale_shuffle_partitions(self.spark, self._location(name).size())
        return self.spark.read.schema(ddl(schema)).parquet(self._location(name).path)


def read_stats_variants(
    spark: SparkSession, paths: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Union named schema variants of the statistics feed, recording each name in a ``layout`` column.

    Variants missing a required column are skipped and returned as a mapping to that column's name.
    """
    valid_dfs = [
        layouts.bind_stats(empty_frame(spark, layouts.STATS_SCHEMA)).withColumn(
            "layout", F.lit("")
        )
    ]
    rejected_variants = {}
    for variant, path in paths.items():
        try:
            valid_dfs.append(
                layouts.bind_stats(spark.read.parquet(path)).withColumn(
                    "layout", F.lit(variant)
                )
            )
        except layouts.MissingColumnError as error:
            log.warning("rejected layout %r: %s", variant, error)
            rejected_variants[variant] = error.column
    return union_by_name(*valid_dfs), rejected_variants
