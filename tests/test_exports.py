"""Tests for exports and numeric downcasting. The edge-case strings are synthetic."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from hashmark.warehouse.csv_export import export_csv, read_csv
from hashmark.warehouse.database import Database
from hashmark.warehouse.narrowing import write_downcast
from tests.builders import make_df, values

COLUMNS = {"name": "string", "yards": "double", "note": "string", "flag": "boolean"}
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a\t",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "a\\",
    '\\"',
    "\\n",
    "a\nb",
    "a\r\nb",
    "\r",
    "#1",
    "é🏈",
    "null",
    None,
]


def test_csv_format_is_compatible_with_bulk_loaders(spark, root):
    export_csv(make_df(spark, [("earlier", 1.0, "", False)], COLUMNS), root / "export")
    export_csv(
        make_df(spark, [('A "B", C\\', float("nan"), "", True)], COLUMNS),
        root / "export",
    )
    files = Path(root.path.removeprefix("file:"), "export").glob("*.csv")
    assert "".join(file.read_text() for file in files) == '"A ""B"", C\\",\\N,"",t\n'


@given(
    st.lists(
        st.tuples(st.text(',"\\\r\n #aé\t\0'), st.floats(allow_nan=False)), min_size=30
    )
)
def test_csv_round_trip_preserves_values(spark, root, samples):
    rows = [(name, yards, name, True) for name, yards in samples] + [
        (name, None, name, None) for name in EDGE_CASE_STRINGS
    ]
    source_df = make_df(spark, rows, COLUMNS)
    export_csv(source_df, root / "export")
    assert values(read_csv(root / "export", COLUMNS)) == values(source_df)


def test_rejects_sql_injection_in_schema_name():
    with pytest.raises(ValueError, match="schema name"):
        Database("jdbc:derby:unused", schema="nfl; DROP TABLE dim_team")


def test_downcasts_only_measures_with_negligible_precision_loss(spark, tmp_path):
    stats_df = make_df(
        spark,
        [(0.1, 16777217.0, None), (float("nan"), 2.0, None)],
        "fine double, large double, unused double",
    )
    errors_df = write_downcast(stats_df, stats_df.columns, f"{tmp_path}/narrowed")
    assert values(errors_df) == [
        ("fine", 1, 1, pytest.approx(1.49e-9, rel=0.01), True),
        ("large", 2, 1, 1.0, False),
        ("unused", 0, 0, 0.0, True),
    ]
    assert spark.read.parquet(f"{tmp_path}/narrowed").dtypes == [
        ("fine", "float"),
        ("large", "double"),
        ("unused", "float"),
    ]
