"""End-to-end tests for the command-line interface."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from hashmark import cli
from hashmark.schemas import LINES
from hashmark.sources.snapshot import Snapshot
from tests.builders import (
    make_arrow_table,
    make_feed_table,
    write_feeds,
    make_line,
    values,
)
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("text", "seasons"),
    [
        ("2015-2017", (2015, 2016, 2017)),
        ("2016 - 2015", (2015, 2016)),
        ("2019, 2015", (2015, 2019)),
    ],
)
def test_parses_season_ranges_and_lists(text, seasons):
    assert cli.seasons(text) == seasons


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(cli.discover_jobs())


def test_load_requires_mode(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["load", str(tmp_path)])


def test_restore_and_cluster_preserve_all_rows(spark, scrambled_data, tmp_path):
    namespace = f"cli_{uuid.uuid4().hex}"
    cli.main(
        [
            "restore",
            scrambled_data,
            "--warehouse",
            str(tmp_path),
            "--namespace",
            namespace,
        ]
    )
    cli.main(["cluster", str(tmp_path), "--namespace", namespace])
    assert_same_rows(
        spark.table(f"{namespace}.{LINES.name}"), Snapshot(spark, scrambled_data).lines
    )


def test_stream_lines_ingests_new_feed_files_incrementally(spark, tmp_path):
    write_feeds(spark, tmp_path)
    (tmp_path / "betting_lines.parquet").mkdir()
    for book in ("DK", "FD"):
        pq.write_table(
            make_feed_table("betting_lines", [{"book": book}]),
            tmp_path / "betting_lines.parquet" / f"{book}.parquet",
        )
        cli.main(
            ["stream", "lines", str(tmp_path), f"{tmp_path}/live", "--seasons", "2024"]
        )
    assert values(spark.read.parquet(f"{tmp_path}/live/{LINES.name}"), "book") == [
        "DraftKings",
        "FanDuel",
    ]


def test_stream_board_reads_quotes_from_directory(spark, tmp_path):
    (tmp_path / "quotes").mkdir()
    pq.write_table(
        make_arrow_table([make_line(0), make_line(1)], LINES.columns),
        tmp_path / "quotes" / "first.parquet",
    )
    cli.main(["stream", "board", f"{tmp_path}/quotes", f"{tmp_path}/live"])
    assert values(spark.read.parquet(f"{tmp_path}/live/line_board"), "quotes") == [2]
