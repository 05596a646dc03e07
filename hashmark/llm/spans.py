"""Utilities for merging and removing text spans, given as half-open ranges of code points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hashmark.llm.arrays import to_object_array
from hashmark.llm.corpus import apply_arrow_udf

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
SPANS_TYPE = pa.list_(SPAN_TYPE)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return them sorted by start. Adjacent spans are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= running_max_end[:-1]
    return starts[is_group_start], running_max_end[np.roll(is_group_start, -1)]


def remove_spans(text: Column, spans: Column | str) -> Column:
    """Remove ``spans`` from ``text``. The text must not be null, and the spans must be sorted and disjoint."""

    def remove_from_text(row_text: str, row_spans: list[dict]) -> str:
        keep_starts = [0, *(span["end"] for span in row_spans)]
        keep_ends = [*(span["start"] for span in row_spans), len(row_text)]
        return "".join(
            row_text[start:end] for start, end in zip(keep_starts, keep_ends)
        )

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, to_object_array(texts), span_lists.to_pylist()),
            pa.string(),
        )

    return apply_arrow_udf(remove_from_batch, pa.string(), text, spans)
