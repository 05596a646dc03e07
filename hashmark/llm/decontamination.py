"""Benchmark decontamination of training documents, using an FM-index per corpus shard."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hashmark.llm import arrays
from hashmark.llm.arrays import TokenizedBatch
from hashmark.llm.corpus import (
    apply_arrow_udf,
    configure_session,
    temp_column_name,
    row_key_columns,
    sanitized_text,
    left_join_lookup,
)
from hashmark.llm.fm_index import FmIndex
from hashmark.llm.spans import SPAN_TYPE, SPANS_TYPE, merge_spans, remove_spans
from hashmark.operators.keyed import union_by_name
from hashmark.storage import materialize

WINDOW_WORDS = 13
HIT_PERCENT = 5
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 5 << 20
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_END, _BETWEEN_TEXTS, _FIRST_WORD = range(3)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_words": SPANS_TYPE,
        "hit_spans": SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)
_ACCUMULATED_FIELDS = ("hit_words", "item_ids")


class _BenchmarkNgrams(NamedTuple):
    """The word n-grams of a benchmark block, each stored as an offset into ``words``, a length and an item index."""

    words: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An
    n-gram is any ``window`` consecutive words of an item, or all words of a shorter item. A word
    in a document is a hit if it is part of a matching n-gram. The added columns are:

    - ``n_words`` and ``n_hit``, and ``contaminated`` if at least ``hit_percent`` of the words are hits;
    - ``item_ids``: the distinct ids of items with a matching n-gram, as sorted strings;
    - ``hit_spans``: the merged matches, in code points, and ``clean_text``, with those spans removed.

    A null text has no words. An item without words has no n-grams; one without an id can still match.

    Each task indexes its documents a few megabytes at a time. The benchmark is broadcast in blocks of
    about ``block_bytes``, and a single block needs no shuffle. Each additional block costs a scan that
    materializes only its hits, and all of those hits are joined back to the documents in one join.
    """
    result_col = temp_column_name("findings")
    result = F.col(result_col)
    columns = {field: result[field] for field in ("n_words", "n_hit", "hit_spans")}
    columns["item_ids"] = F.array_sort(
        F.array_distinct(F.array_compact(result["item_ids"]))
    )
    columns["contaminated"] = _is_contaminated(result, hit_percent)
    annotated = (
        _with_benchmark_matches(docs, result_col, benchmark, window, block_bytes)
        .withColumns(columns)
        .drop(result_col)
    )
    return annotated.withColumn(
        "clean_text", remove_spans(sanitized_text(), "hit_spans")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    result_col = temp_column_name("findings")
    annotated = _with_benchmark_matches(
        docs, result_col, benchmark, window, BLOCK_BYTES
    )
    return annotated.where(~_is_contaminated(F.col(result_col), hit_percent)).drop(
        result_col
    )


def _is_contaminated(result: Column, hit_percent: int) -> Column:
    return (result["n_hit"] > 0) & (
        100 * result["n_hit"] >= hit_percent * result["n_words"]
    )


def _with_benchmark_matches(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add match results to ``docs`` as ``result_col``. The last block's search merges in the earlier blocks' hits."""
    sc = configure_session(docs.sparkSession).sparkContext
    row_keys = row_key_columns()
    previous_matches = F.lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    block_hits = []
    *first_blocks, last_block = _split_benchmark(benchmark, block_bytes)

    def broadcast_ngrams(items: DataFrame) -> Broadcast:
        return sc.broadcast(tuple(_build_benchmark_ngrams(items.toArrow(), window)))

    for block in map(broadcast_ngrams, first_blocks):
        matches = docs.withColumns(row_keys).select(
            *row_keys, _search_block(block, previous_matches).alias("found")
        )
        matches = matches.where("found.n_hit > 0").select(
            *row_keys, *(f"found.{field}" for field in _ACCUMULATED_FIELDS)
        )
        block_hits.append(materialize(matches, "benchmark-hits"))
        block.unpersist()
    if block_hits:
        merged_hits = F.struct(
            *(
                F.flatten(F.collect_set(field)).alias(field)
                for field in _ACCUMULATED_FIELDS
            )
        )
        docs = left_join_lookup(
            docs,
            union_by_name(*block_hits)
            .groupBy(*row_keys)
            .agg(merged_hits.alias(result_col)),
            row_keys,
        )
        previous_matches = F.col(result_col)
    return docs.withColumn(
        result_col, _search_block(broadcast_ngrams(last_block), previous_matches)
    )


def _search_block(block: Broadcast, previous_matches: Column) -> Column:
    def search_batch(texts: pa.Array, previous: pa.StructArray) -> pa.Array:
        shards = arrays.iter_batch_slices(texts, SHARD_BYTES, len(texts))
        ngrams = _BenchmarkNgrams(*block.value)
        return pa.concat_arrays(
            [_search_shard(texts[shard], previous[shard], ngrams) for shard in shards]
        )

    return apply_arrow_udf(
        search_batch, _MATCH_RESULT_TYPE, sanitized_text(), previous_matches
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks of about ``block_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    for block_id in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )


def _build_benchmark_ngrams(items: pa.Table, window: int) -> _BenchmarkNgrams:
    words = arrays.split_words(items["text"].combine_chunks(), SEPARATORS)
    word_counts = np.diff(words.offsets)
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - window + 1, 1), 0)
    item_indices = np.repeat(np.arange(len(word_counts)), ngram_counts)
    starts = arrays.concat_ranges(words.offsets[:-1], ngram_counts)
    lengths = np.minimum(word_counts, window)[item_indices]
    return _BenchmarkNgrams(
        words.ids,
        words.vocabulary,
        starts,
        lengths,
        item_indices,
        items["item_id"].combine_chunks(),
    )


def _search_shard(
    texts: pa.Array, previous_matches: pa.StructArray, ngrams: _BenchmarkNgrams
) -> pa.StructArray:
    """Search ``texts`` for ``ngrams`` and merge the results with ``previous_matches`` from other blocks."""
    words = arrays.split_words(texts, SEPARATORS)
    starts, ends, rows, item_indices = _find_occurrences(words, ngrams)
    previous = dict(zip(previous_matches.type.names, previous_matches.flatten()))

    word_offsets = words.offsets[
        previous["hit_words"].value_parent_indices().to_numpy()
    ]
    previous_starts, previous_ends = (
        bound.to_numpy() + word_offsets
        for bound in previous["hit_words"].flatten().flatten()
    )
    starts, ends = merge_spans(
        np.append(starts, previous_starts), np.append(ends, previous_ends)
    )

    rows = np.append(rows, previous["item_ids"].value_parent_indices().to_numpy())
    flat_ids = pa.concat_arrays(
        [
            ngrams.item_ids.take(item_indices),
            previous["item_ids"].flatten().cast(ngrams.item_ids.type),
        ]
    )
    order = np.argsort(rows)
    item_ids = arrays.build_list_array(rows[order], flat_ids.take(order), len(texts))
    return pa.StructArray.from_arrays(
        [*_summarize_hits(texts, words, starts, ends), item_ids],
        type=_MATCH_RESULT_TYPE,
    )


def _find_occurrences(
    words: TokenizedBatch, ngrams: _BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word offsets of every match in the shard, and the distinct (row, item) pairs."""
    symbols = np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _BETWEEN_TEXTS)
    index = FmIndex(np.append(symbols, symbols.dtype.type(_END)))
    word_to_symbol = (
        pc.add(pc.index_in(ngrams.vocabulary, words.vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    range_starts, counts = index.search(
        word_to_symbol[ngrams.words], ngrams.starts, ngrams.lengths
    )

    # Deduplicate matched n-grams so that one shared by many items is located only once.
    matched = np.flatnonzero(counts)
    matched = matched[np.lexsort((ngrams.lengths[matched], range_starts[matched]))]
    group_starts = np.flatnonzero(
        arrays.run_start_mask(range_starts[matched])
        | arrays.run_start_mask(ngrams.lengths[matched])
    )
    group_sizes = np.diff(group_starts, append=len(matched))
    unique_ngrams = matched[group_starts]
    positions = index.locate(range_starts[unique_ngrams], counts[unique_ngrams])
    group_ids = np.repeat(np.arange(len(unique_ngrams)), counts[unique_ngrams])
    rows = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )
    starts = positions - rows
    ends = starts + ngrams.lengths[unique_ngrams][group_ids]

    rows, group_ids = np.divmod(arrays.distinct(rows << 32 | group_ids), 1 << 32)
    item_indices = ngrams.items[
        matched[arrays.concat_ranges(group_starts[group_ids], group_sizes[group_ids])]
    ]
    return (
        starts,
        ends,
        *np.divmod(
            arrays.distinct(
                np.repeat(rows, group_sizes[group_ids]) << 32 | item_indices
            ),
            1 << 32,
        ),
    )


def _summarize_hits(
    texts: pa.Array, words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> list:
    """Return each text's word count, hit count, and hit spans in both word and code point offsets."""
    rows = np.searchsorted(words.offsets, starts, "right") - 1

    def group_spans_by_text(
        span_starts: np.ndarray, span_ends: np.ndarray, text_offsets: np.ndarray
    ) -> pa.Array:
        spans = pa.StructArray.from_arrays(
            [span_starts - text_offsets, span_ends - text_offsets], type=SPAN_TYPE
        )
        return arrays.build_list_array(rows, spans, len(texts))

    data, byte_offsets = arrays.get_utf8_buffers(texts)
    byte_positions = np.array(
        [words.starts[starts], words.ends[ends - 1], byte_offsets[rows]]
    )
    char_positions = byte_positions - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_positions
    )
    n_hit = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return [
        np.diff(words.offsets),
        n_hit,
        group_spans_by_text(starts, ends, words.offsets[rows]),
        group_spans_by_text(*char_positions),
    ]
