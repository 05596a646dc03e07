"""Tests for keyed table writes, including crash recovery."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from hashmark.schemas import TableSpec
from hashmark.storage import Location
from hashmark.warehouse.table import AuditResult, AuditError, KeyedTable
from tests.builders import make_df, values

QUOTES_SPEC = TableSpec(
    "quotes",
    {"id": "string", "line": "double", "season": "int", "week": "int", "price": "int"},
    key=("id", "line"),
    nullable_key=("line",),
    partition_by=("season", "week"),
)
NAMES_SPEC = TableSpec("names", {"id": "string", "name": "string"}, key=("id",))
EXISTING_ROWS = [
    ("a", None, 2022, 1, 1),
    ("b", 1.0, 2023, 1, 1),
    ("c", 1.0, 2024, 1, 1),
    ("d", 1.0, None, None, 1),
]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def quotes(spark):
    return lambda rows: make_df(spark, rows, QUOTES_SPEC.columns)


@pytest.fixture
def table(root, quotes) -> KeyedTable:
    quotes_table = KeyedTable(root, QUOTES_SPEC)
    quotes_table.stage_insert(quotes(EXISTING_ROWS)).publish()
    return quotes_table


def test_insert_preserves_existing_rows_and_is_idempotent(table, quotes):
    batch = [("a", None, 2022, 1, 2), ("a", 2.0, 2022, 1, 2), ("d", 1.0, 2024, 1, 2)]
    for rows in (batch, batch, []):
        table.stage_insert(quotes(rows)).publish()
        assert values(table.read()) == [EXISTING_ROWS[0], batch[1], *EXISTING_ROWS[1:]]


def test_replace_overwrites_only_specified_partitions(table, quotes):
    unaffected_files = set(
        table.read().filter("season = 2022").select("id", F.input_file_name()).collect()
    )
    batch = [("e", 1.0, 2024, 2, 2), ("d", 1.0, 2024, 2, 2), ("f", 1.0, 2022, 1, 2)]
    table.stage_replace(quotes(batch), [(2023,), (2024,)]).publish()
    assert values(table.read()) == [EXISTING_ROWS[0], EXISTING_ROWS[3], batch[0]]
    assert unaffected_files <= set(
        table.read().select("id", F.input_file_name()).collect()
    )


def test_upsert_replaces_whole_rows_and_quarantines_null_keys(spark, root):
    names_table = KeyedTable(root, NAMES_SPEC)
    names_table.stage_upsert(
        make_df(spark, [("a", "old"), ("b", "old")], NAMES_SPEC.columns)
    ).publish()
    first_batch = [("a", "first"), ("c", "first"), (None, "x")]
    second_batch = [("a", None), (None, "y")]
    change = names_table.stage_upsert(
        make_df(spark, first_batch, NAMES_SPEC.columns),
        make_df(spark, second_batch, NAMES_SPEC.columns),
    )
    assert change.audit() == AuditResult(written=3, set_aside=2)
    assert values(names_table.read(), "name") == ["old", "old"]

    change.publish()
    assert values(names_table.read()) == [("a", None), ("b", "old"), ("c", "first")]
    assert values(change.set_aside(), "name") == ["x", "y"]


def test_audit_rejects_duplicate_keys(table, quotes):
    with pytest.raises(AuditError, match="repeat a key"):
        table.stage_insert(
            quotes([("z", None, 2024, 1, 1), ("z", None, 2024, 2, 2)])
        ).audit()


def test_rewrite_compacts_files_and_raises_on_data_loss(table, quotes):
    table.stage_insert(quotes([("e", 1.0, 2024, 1, 1)])).publish()
    rows_before = values(table.read())
    table.rewrite(table.read())
    assert values(table.read()) == rows_before
    assert len(table.read().inputFiles()) == len(EXISTING_ROWS)
    with pytest.raises(AuditError, match="differ"):
        table.rewrite(quotes([(None, 1.0, 2024, 1, 1)]))


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).selectExpr(
        "id", "2024 AS season", "IF(id = 3, raise_error('lost'), 1) AS price"
    )
    with pytest.raises(Exception, match="lost"):
        table.stage_replace(failing_df, [()])
    assert values(table.read()) == EXISTING_ROWS


def test_crash_at_any_rename_recovers_to_old_or_new_table(root, quotes, monkeypatch):
    batch = [("e", 1.0, 2024, 2, 2), ("f", 1.0, 2025, 1, 2)]
    original_move = Location.move_to
    for max_renames in count():
        table = KeyedTable(root / str(max_renames), QUOTES_SPEC)
        table.stage_insert(quotes(EXISTING_ROWS)).publish()
        change = table.stage_replace(quotes(batch), [(2023,), (2024,), (2025,)])
        remaining_renames = iter(range(max_renames))

        def move_or_crash(source, target, remaining_renames=remaining_renames):
            if next(remaining_renames, None) is None:
                raise SimulatedCrash
            original_move(source, target)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", move_or_crash)
            try:
                change.publish()
                break
            except SimulatedCrash:
                pass
        recovered_rows = values(
            KeyedTable.for_writing(root / str(max_renames), QUOTES_SPEC).read()
        )
        assert recovered_rows == (
            EXISTING_ROWS
            if max_renames == 0
            else [EXISTING_ROWS[0], EXISTING_ROWS[3], *batch]
        )
    assert max_renames > 4
