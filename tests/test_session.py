"""Tests for isolation between concurrent Spark actions."""

from functools import partial
from threading import Barrier

from hashmark.session import run_concurrently


def test_concurrent_actions_inherit_local_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    key = "hashmark.test.owner"
    barrier = Barrier(2, timeout=60)

    def set_and_read_property(value: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty(key)
        sc.setLocalProperty(key, value)
        barrier.wait()
        return inherited, sc.getLocalProperty(key)

    sc.setLocalProperty(key, "caller")
    try:
        results = run_concurrently(
            spark,
            partial(set_and_read_property, "first"),
            partial(set_and_read_property, "second"),
        )
        assert results == [("caller", "first"), ("caller", "second")]
        assert sc.getLocalProperty(key) == "caller"
    finally:
        sc.setLocalProperty(key, None)
