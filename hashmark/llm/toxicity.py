"""Toxicity scoring with character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Features are binary indicators of n-gram presence, so an insult has the same weight regardless of text
length. Only n-grams that differ significantly between the classes are selected as features; otherwise
noise from the many rare n-grams in a long text would outweigh the signal from that insult.

Each n-gram is counted by its own 54-bit hash, and all significant n-grams are kept. With shared hash
buckets, collisions would dilute a rare insult, and a long enough text would activate every bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.arrays import (
    hash_character_ngrams,
    distinct,
    build_list_array,
    iter_batch_slices,
    to_object_array,
    run_start_mask,
)
from hashmark.llm.corpus import (
    apply_arrow_udf,
    configure_session,
    text_key,
    sanitized_text,
)
from hashmark.llm.logistic import fit_logistic, sigmoid
from hashmark.llm.near_duplicates import near_duplicate_groups
from hashmark.storage import materialize, scratch_scope

NGRAM_ORDERS = (4, 5, 6, 7, 8)
BUCKET_BITS = 22
MAX_TRAINING_ROWS = 50_000
# G-test critical value for a p-value of about 1e-4.
MIN_G_STATISTIC = 15.0
PENALTY = 3.0
THRESHOLD = 0.3

_NGRAM_BITS = 54
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1
_BUCKET_SHIFT = _NGRAM_BITS - BUCKET_BITS
_NUM_BUCKETS = 1 << BUCKET_BITS
_BLOCK_BITS = 9
_MAX_BUFFERED_NGRAMS = 1 << 22
# N-gram counts use several times the disk space of the source text, so large inputs are shuffled
# in multiple passes, each covering a subset of the hashes.
_NGRAMS_PER_PASS = 1 << 26
_PASS_COUNTS = (1, 2, 4, 8)

_NgramPredicate = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model over the sorted hashes in ``ngrams``.

    A text's log-odds are ``intercept`` plus the ``weights`` of the n-grams it contains.
    """

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    *,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Train the classifier on documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_training_rows`` labelled ids are sampled by hash. Counting and fitting run on the
    cluster; the driver collects only a few values per significant n-gram.

    Null ids and null or invalid labels are ignored. An id with conflicting labels is treated as toxic,
    and only one text is used per id. Exact duplicates count once, as toxic if at least half of them
    are, so that heavily duplicated text does not bias the model. Each near-duplicate group contributes
    one example per label, since its texts may differ only by an insult. With no training examples,
    every score is 0.
    """
    configure_session(docs.sparkSession)
    with scratch_scope():
        examples = _deduplicate_examples(
            _sample_training_examples(docs, labels, max_training_rows)
        )
        ngrams, log_count_ratios = _select_features(examples)
        if not len(ngrams):
            n_toxic, n_clean = examples.selectExpr(
                "count_if(toxic = 1)", "count_if(toxic = 0)"
            ).first()
            return ToxicityModel(
                ngrams,
                np.zeros(0),
                np.log(n_toxic / (n_clean + 1)) if n_toxic else -np.inf,
            )

        def featurize_batch(texts: pa.Array) -> pa.Array:
            return build_list_array(*_extract_features(texts, ngrams), len(texts))

        features = apply_arrow_udf(featurize_batch, pa.list_(pa.int32()), "text").alias(
            "features"
        )
        training_data = materialize(
            examples.select(F.col("toxic").alias("label"), features),
            "toxicity-features",
        )
        coefficients, intercept = fit_logistic(training_data, log_count_ratios, penalty)
    return ToxicityModel(ngrams, coefficients * log_count_ratios, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label that is 1 when ``score >= threshold``.

    Each row is scored on its text alone, without a shuffle. Null or empty text has no features and
    gets the intercept-only score.
    """
    configure_session(docs.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, feature_indices = _extract_features(texts, model.ngrams)
        return pa.array(
            sigmoid(
                np.bincount(rows, model.weights[feature_indices], len(texts))
                + model.intercept
            )
        )

    scored = docs.withColumn(
        "score", apply_arrow_udf(score_batch, pa.float64(), sanitized_text())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.min_by(sanitized_text(), text_key()).alias("text")
    )
    majority_label = F.round(F.avg("toxic")).cast("int")
    return deduplicated_docs.groupBy("text").agg(majority_label.alias("toxic"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate group and ``toxic`` label, and materialize the result."""
    with scratch_scope() as results:
        texts = materialize(examples.withColumn("doc_id", text_key()), "toxicity-texts")
        groups = near_duplicate_groups(texts).join(
            texts.select("doc_id", "toxic"), "doc_id"
        )
        representative_ids = (
            groups.groupBy("component_id", "toxic")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )
        deduplicated = texts.join(
            F.broadcast(representative_ids), "doc_id", "left_semi"
        ).select("toxic", "text")
        results.append(materialize(deduplicated, "toxicity-examples"))
    return results[0]


def _select_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all statistically significant n-grams and their log-count ratios.

    Counts are smoothed in proportion to class size, so an unseen n-gram would have a log-count ratio of 0.
    """

    def count_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            sum(
                np.bincount(rows, minlength=len(texts))
                for rows, _ in _iter_ngrams(texts)
            )
        )

    ngram_counts = examples.select(
        "toxic", apply_arrow_udf(count_ngrams, pa.int64(), "text").alias("size")
    )
    totals_by_label = dict(ngram_counts.groupBy("toxic").sum("size").collect())
    total_ngrams = sum(totals_by_label.values())
    toxic_fraction = (totals_by_label.get(1, 0) + 1) / (total_ngrams + 2)
    n_passes = next(
        (count for count in _PASS_COUNTS if total_ngrams <= count * _NGRAMS_PER_PASS),
        _PASS_COUNTS[-1],
    )
    ngram_stats = np.vstack(
        [
            _find_significant_ngrams(examples, toxic_fraction, pass_index, n_passes)
            for pass_index in range(n_passes)
        ]
    )
    ngrams, clean_counts, toxic_counts = ngram_stats[
        np.argsort(ngram_stats[:, 0])
    ].T.copy()
    return ngrams, np.log(
        (toxic_counts / toxic_fraction + 2) / (clean_counts / (1 - toxic_fraction) + 2)
    )


def _find_significant_ngrams(
    examples: DataFrame, toxic_fraction: float, pass_index: int, n_passes: int
) -> np.ndarray:
    """Return (hash, clean count, toxic count) rows for significant n-grams with ``hash % n_passes == pass_index``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for rows, ngrams in _iter_ngrams(
                batch["text"],
                lambda packed_keys: packed_keys & (n_passes - 1) == pass_index,
            ):
                buffer.append(ngrams << 1 | labels[rows])
                n_buffered += len(rows)
                if n_buffered >= _MAX_BUFFERED_NGRAMS:
                    yield from _count_keys_by_block(np.concatenate(buffer))
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield from _count_keys_by_block(np.concatenate(buffer))

    def aggregate_and_filter(block: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(to_object_array(block["keys"])), np.int64)
        partial_counts = np.frombuffer(
            b"".join(to_object_array(block["counts"])), np.uint32
        )
        ngrams, ngram_indices = np.unique(keys >> 1, return_inverse=True)
        counts = (
            np.bincount(2 * ngram_indices + (keys & 1), partial_counts, 2 * len(ngrams))
            .astype(np.int64)
            .reshape(-1, 2)
        )
        is_significant = _g_statistic(counts.T, toxic_fraction) >= MIN_G_STATISTIC
        return pa.table(
            {
                "found": [
                    np.column_stack(
                        [ngrams[is_significant], counts[is_significant]]
                    ).tobytes()
                ]
            }
        )

    blocks = examples.mapInArrow(
        count_partition, "block long, keys binary, counts binary"
    ).groupBy("block")
    significant_rdd = blocks.applyInArrow(aggregate_and_filter, "found binary").rdd
    serialized_stats = b"".join(row.found for row in significant_rdd.collect())
    significant_rdd.cleanShuffleDependencies(blocking=True)
    return np.frombuffer(serialized_stats, np.int64).reshape(-1, 3)


def _count_keys_by_block(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count occurrences of each ``hash << 1 | label`` key and yield the counts in blocks by hash prefix."""
    keys, counts = np.unique(keys, return_counts=True)
    blocks = keys >> (_NGRAM_BITS + 1 - _BLOCK_BITS)
    starts = np.flatnonzero(run_start_mask(blocks))
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        block_keys = keys[start:stop].tobytes()
        block_counts = counts[start:stop].astype(np.uint32).tobytes()
        yield pa.record_batch(
            {"block": [blocks[start]], "keys": [block_keys], "counts": [block_counts]}
        )


def _g_statistic(counts: np.ndarray, toxic_fraction: float) -> np.ndarray:
    """Compute the G statistic for each column of clean and toxic counts."""
    expected = np.outer(
        [1 - toxic_fraction, toxic_fraction], np.maximum(counts.sum(axis=0), 1)
    )
    return 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)


def _iter_ngrams(
    texts: pa.Array, is_wanted: _NgramPredicate | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sorted, distinct (row index, n-gram hash) pairs, optionally filtered by ``is_wanted``."""
    for batch_slice in iter_batch_slices(
        texts, max_bytes=64 << 10, max_rows=1 << (63 - _NGRAM_BITS)
    ):
        keys_by_order = hash_character_ngrams(
            texts[batch_slice], NGRAM_ORDERS, _NGRAM_BITS
        )
        filtered_keys = [
            packed_keys.compress(is_wanted(packed_keys)) if is_wanted else packed_keys
            for packed_keys in keys_by_order
        ]
        pairs = distinct(np.concatenate(filtered_keys))
        pairs = pairs[pairs & _NGRAM_MASK != 0]
        yield (pairs >> _NGRAM_BITS) + batch_slice.start, pairs & _NGRAM_MASK


def _extract_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered (row index, feature index) pairs for the sorted ``features`` present in each text.

    Hash buckets are only a prefilter that skips the binary search for n-grams that cannot be features.
    """
    bucket_has_feature = np.zeros(_NUM_BUCKETS, bool)
    bucket_has_feature[features >> _BUCKET_SHIFT] = True
    rows, feature_indices = [], []
    for batch_rows, ngrams in _iter_ngrams(
        texts,
        lambda packed_keys: bucket_has_feature.take(
            packed_keys >> _BUCKET_SHIFT & _NUM_BUCKETS - 1
        ),
    ):
        candidate_indices = np.searchsorted(features, ngrams)
        is_feature = features.take(candidate_indices, mode="clip") == ngrams
        rows.append(batch_rows[is_feature])
        feature_indices.append(candidate_indices[is_feature])
    return np.concatenate(rows), np.concatenate(feature_indices)
