"""Passage-level deduplication based on spans of consecutive sentences that occur more than once."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hashmark.llm.arrays import to_object_array
from hashmark.llm.corpus import (
    apply_arrow_udf,
    configure_session,
    temp_column_name,
    row_key_columns,
    sanitized_text,
    expand_struct,
    left_join_lookup,
)
from hashmark.llm.spans import SPANS_TYPE, remove_spans
from hashmark.operators.keyed import lookup_join
from hashmark.storage import materialize

# With 96 bits, the probability of any collision among 10^13 spans is below 0.1%.
DIGEST_BYTES = 12

# A sentence ends at a newline, at a full-width terminator, or at a terminator followed by
# up to eight more punctuation marks and then whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"[\n.!?…。！？](?:(?<=[\n。！？])|[^\w\s]{0,8}+\s)\s*+"
)
_WORD_PATTERN = re.compile(r"\S+")
_REMOVAL_RESULT_TYPE = pa.struct({"n_removed": pa.int64(), "removed_spans": SPANS_TYPE})


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for the sentence spans considered for deduplication.

    A span qualifies if it has at least ``sentences`` sentences and ``min_words`` words, or at least
    ``long_words`` words. ``min_words`` prevents accidental matches on spans like "Yes. No. Maybe.",
    and ``long_words`` catches passages made of a few long sentences.

    Sentences longer than ``run_on_words`` words, as in transcripts or lists, are split into clauses
    of at most ``clause_words`` words, each treated as a sentence. With the defaults, a duplicate
    48-word passage in such text is always detected, regardless of its offset.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    run_on_words: int = 40
    clause_words: int = 12

    def clauses(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Return each clause's ``(start, stop)`` word range, splitting before the minimum-hash word of each window.

        This is winnowing (Schleimer, Wilkerson and Aiken, 2003): boundaries within a passage do not
        depend on the surrounding text.
        """
        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        min_hash_offsets = sliding_window_view(
            hashes, min(self.clause_words, len(words))
        ).argmin(axis=1)
        return pairwise(
            sorted(
                {
                    0,
                    len(words),
                    *(min_hash_offsets + np.arange(len(min_hash_offsets))).tolist(),
                }
            )
        )

    def runs(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the shortest qualifying span starting at each sentence and the shortest ending at each.

        Spans are sorted ``(start, stop)`` sentence ranges. Together they cover every sentence of any
        longer qualifying span.
        """
        word_offsets = [0, *accumulate(word_counts)]
        spans = set()
        for index, word_offset in enumerate(word_offsets):
            stop = max(
                index + self.sentences,
                bisect_left(word_offsets, word_offset + self.min_words),
            )
            stop = min(stop, bisect_left(word_offsets, word_offset + self.long_words))
            if stop < len(word_offsets):
                spans.add((index, stop))
            start = min(
                index - self.sentences,
                bisect_right(word_offsets, word_offset - self.min_words) - 1,
            )
            start = max(
                start, bisect_right(word_offsets, word_offset - self.long_words) - 1
            )
            if start >= 0:
                spans.add((start, index))
        return sorted(spans)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Deduplicate passages, adding ``n_removed`` (sentences), ``removed_spans`` (code points) and ``clean_text``.

    Sentence spans are compared after normalizing case and whitespace. The first occurrence of a span
    is the earliest one in the lowest ``doc_id``. Every sentence covered by any other occurrence is
    removed, along with its trailing whitespace.

    Rows with the same id are not deduplicated against each other. Rows with a null id and texts too
    short for a qualifying span are skipped and left unchanged. Null text becomes an empty string.

    Only digests are compared. They are pre-aggregated before the shuffle, and Spark can split skewed
    partitions in the join back to the documents, so a passage may occur in any fraction of the corpus.
    """
    configure_session(docs.sparkSession)

    def compute_batch_digests(texts: pa.Array) -> pa.Array:
        digests = (_compute_span_digests(text, rule) for text in to_object_array(texts))
        return pa.array(digests, pa.list_(pa.binary()))

    def find_batch_removals(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        removals = (
            _find_spans_to_remove(text, doc_duplicates, rule)
            for text, doc_duplicates in zip(
                to_object_array(texts), duplicates.to_pylist()
            )
        )
        return pa.array(removals, _REMOVAL_RESULT_TYPE)

    key_columns = row_key_columns()
    digests = apply_arrow_udf(
        compute_batch_digests, pa.list_(pa.binary()), sanitized_text()
    ).alias("digests")
    hashed = (
        docs.filter("doc_id IS NOT NULL")
        .withColumns(key_columns)
        .select(*key_columns, digests)
    )
    spans = materialize(hashed, "sentence-spans").select(
        *key_columns, F.explode("digests").alias("digest")
    )
    duplicate_digests = (
        spans.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), F.count("*").alias("n"))
        .filter("n > 1")
    )

    duplicates_col = temp_column_name("repeats")
    duplicate_struct = F.struct(
        "digest", (F.col("doc_id") == F.col("owner")).alias("is_owner")
    )
    duplicates = (
        lookup_join(spans, duplicate_digests, ["digest"])
        .groupBy(*key_columns)
        .agg(F.collect_set(duplicate_struct).alias(duplicates_col))
    )
    affected_text = F.when(
        F.col(duplicates_col).isNotNull(), sanitized_text()
    ).otherwise("")
    with_removals = expand_struct(
        left_join_lookup(docs, duplicates, key_columns),
        apply_arrow_udf(
            find_batch_removals, _REMOVAL_RESULT_TYPE, affected_text, duplicates_col
        ),
    )
    return with_removals.drop(duplicates_col).withColumn(
        "clean_text", remove_spans(sanitized_text(), "removed_spans")
    )


def _split_sentences(text: str, rule: SpanRule) -> Iterator[tuple[int, list[str]]]:
    """Yield the start offset and lowercased words of each sentence."""
    content_start = len(text) - len(text.lstrip())
    ends = [
        match.end() for match in _SENTENCE_END_PATTERN.finditer(text, content_start)
    ]
    for start, end in pairwise([content_start, *ends, len(text)]):
        words = text[start:end].lower().split()
        if len(words) > rule.run_on_words:
            word_starts = [
                match.start() for match in _WORD_PATTERN.finditer(text, start, end)
            ]
            yield from (
                (word_starts[clause_start], words[clause_start:clause_stop])
                for clause_start, clause_stop in rule.clauses(words)
            )
        elif words:
            yield start, words


def _extract_spans(
    text: str, rule: SpanRule
) -> tuple[list[int], list[tuple[bytes, int, int]]]:
    """Return the sentence boundary offsets and each span's ``(digest, start, stop)``, indexed by sentence."""
    offsets, sentences, word_counts = [], [], []
    for offset, words in _split_sentences(text, rule):
        offsets.append(offset)
        sentences.append(" ".join(words).encode())
        word_counts.append(len(words))
    return [*offsets, len(text)], [
        (xxh3_128_digest(b" ".join(sentences[start:stop]))[:DIGEST_BYTES], start, stop)
        for start, stop in rule.runs(word_counts)
    ]


def _compute_span_digests(text: str, rule: SpanRule) -> list[bytes]:
    """Return the text's span digests, each at most twice, which is enough to detect a duplicate."""
    counts = Counter(digest for digest, _, _ in _extract_spans(text, rule)[1])
    return [*counts, *(digest for digest, count in counts.items() if count > 1)]


def _find_spans_to_remove(
    text: str, duplicates: list[dict] | None, rule: SpanRule
) -> tuple[int, list[tuple[int, int]]]:
    if not duplicates:
        return 0, []
    seen = {
        duplicate["digest"] for duplicate in duplicates if not duplicate["is_owner"]
    }
    boundaries, spans = _extract_spans(text, rule)
    removed: list[list[int]] = []
    for digest, start, stop in spans:
        if digest not in seen:
            seen.add(digest)
        elif removed and start <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], stop)
        else:
            removed.append([start, stop])
    n_removed = sum(stop - start for start, stop in removed)
    return n_removed, [(boundaries[start], boundaries[stop]) for start, stop in removed]
