"""Tests for the scratch file lifecycle."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from hashmark.storage import materialize, scratch_scope, write_and_reload


def input_files_exist(df) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_scope_deletes_only_its_own_scratch_files_and_passes_results_to_parent_scope(
    spark, root
):
    unscoped_df = materialize(spark.range(3), "before")
    with scratch_scope():
        with scratch_scope() as results:
            intermediate_df = materialize(unscoped_df, "step")
            result_df = materialize(intermediate_df, "result")
            output_df = write_and_reload(intermediate_df, root)
            results += [result_df, output_df]
        assert [input_files_exist(df) for df in (intermediate_df, result_df)] == [
            False,
            True,
        ]
    assert [input_files_exist(df) for df in (unscoped_df, result_df, output_df)] == [
        True,
        False,
        True,
    ]


def test_scope_deletes_scratch_files_on_failure(spark):
    with pytest.raises(RuntimeError), scratch_scope():
        intermediate_df = materialize(spark.range(3), "step")
        raise RuntimeError
    assert not input_files_exist(intermediate_df)
