"""Tests for partition sizing: rows per task must not grow with input size."""

from unittest.mock import Mock

from hashmark import session
from hashmark.session import (
    INITIAL_PARTITIONS,
    apply_session_defaults,
    scale_shuffle_partitions,
)
from tests.builders import write_feeds


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get, mock_spark.conf.set = conf.get, conf.__setitem__
    return mock_spark


def test_cluster_partitions_are_sized_for_highly_compressible_data():
    conf = {}
    apply_session_defaults(mock_cluster_session(conf))
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "16m"
    assert conf["spark.sql.files.maxPartitionBytes"] == "8m"


def test_cluster_skew_join_threshold_matches_advisory_partition_size():
    conf = {}
    apply_session_defaults(mock_cluster_session(conf))
    threshold = conf["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]
    assert threshold == conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"]


def test_shuffle_partitions_scale_with_largest_input():
    conf = {"spark.sql.shuffle.partitions": "200"}
    partition_counts = []
    for input_bytes in (2**20, 2**30, 2**32, 2**31):
        scale_shuffle_partitions(mock_cluster_session(conf), input_bytes)
        partition_counts.append(conf.get(INITIAL_PARTITIONS))
    assert partition_counts == [None, "256", "1024", "1024"]


def test_user_configured_initial_partitions_are_preserved():
    conf = {"spark.sql.shuffle.partitions": "200", INITIAL_PARTITIONS: "50"}
    scale_shuffle_partitions(mock_cluster_session(conf), 2**32)
    assert conf[INITIAL_PARTITIONS] == "50"


def test_reading_feed_scales_shuffle_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 100)
    isolated_spark = spark.newSession()
    try:
        assert (
            write_feeds(isolated_spark, tmp_path, weekly_stats=[{}]).stats.count() == 1
        )
        assert (
            int(isolated_spark.conf.get(INITIAL_PARTITIONS))
            == (tmp_path / "weekly_stats.parquet").stat().st_size // 100
        )
    finally:
        isolated_spark.conf.unset(INITIAL_PARTITIONS)
