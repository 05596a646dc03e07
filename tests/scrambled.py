"""Helpers that write fuzzed or empty copies of the input tables. All corrupted values are synthetic."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hashmark.schemas import FACTS, LINES, PLAYERS, PROPS

# Table name -> (key columns, other non-nullable columns).
FEED_CONSTRAINTS = {
    "weekly_stats": (("stat_seq",), ()),
    "schedules": (("sched_seq",), ()),
    "rosters": (("roster_seq",), ()),
    "team_desc": (("team_seq",), ()),
    "fallback_aliases": (("alias_name",), ("team_abbr",)),
    "betting_lines": (("line_seq",), ()),
    "event_listings": (("poll_id",), ("snapshot_ts",)),
    "event_odds": (("fetch_id",), ("poll_id", "event_id", "fetched_ts")),
    "stored_facts": (FACTS.key, ("load_ts",)),
    "stored_players": (PLAYERS.key, ()),
    "stored_lines": (LINES.key, ("load_ts",)),
    "stored_props": (PROPS.key, ("load_ts",)),
}
REDELIVERED_FEEDS = ("event_listings", "event_odds")


def write_fuzzed_feeds(
    source_dir: str, target_dir: Path, seed: int = 0, mutation_rate: float = 0.04
) -> str:
    """Write fuzzed copies of the input tables.

    Copy each row twice, null, swap or mutate values with probability ``mutation_rate``, then deduplicate by key.
    """
    rng = random.Random(seed)
    for name, (key_columns, required_columns) in FEED_CONSTRAINTS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        source_rows = table.to_pylist()
        non_nullable_columns = {*key_columns, *required_columns} - {"line_value"}
        rows_by_key = {}
        for row_index, source_row in enumerate(source_rows * 2):
            row = dict(source_row)
            for column, value in source_row.items():
                if rng.random() < mutation_rate:
                    mutated_value = rng.choice(
                        [
                            None,
                            rng.choice(source_rows)[column],
                            *_generate_mutations(value),
                        ]
                    )
                    row[column] = (
                        value
                        if mutated_value is None and column in non_nullable_columns
                        else mutated_value
                    )
            if key_columns[0].endswith("_seq") or key_columns[0] == "fetch_id":
                row[key_columns[0]] = row_index
            rows_by_key.setdefault(tuple(row[column] for column in key_columns), row)
        output_rows = list(rows_by_key.values())
        output_rows += (
            rng.sample(output_rows, len(output_rows) // 3)
            if name in REDELIVERED_FEEDS
            else []
        )
        rng.shuffle(output_rows)
        for row in output_rows:
            if row.get("line_value") != row.get("line_value"):
                row["line_value"] = rng.random()
        pq.write_table(
            pa.Table.from_pylist(output_rows, table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_feeds(source_dir: str, target_dir: Path) -> str:
    for name in FEED_CONSTRAINTS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _generate_mutations(value: object) -> list:
    if isinstance(value, str):
        return ["", value.lower(), f"\t{value} ", value[: len(value) // 2]]
    if isinstance(value, float):
        return [float("nan"), 0.0, -value, value + 0.25]
    if isinstance(value, int):
        return (
            [0, value + 1, -100, 100]
            if abs(value) in range(100, 2000)
            else [0, value + 1]
        )
    if value is None:
        return []
    return [
        value + timedelta(minutes=30),
        value + timedelta(minutes=60),
        value + timedelta(microseconds=1),
    ]
