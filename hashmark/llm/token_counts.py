"""Token counting without materializing token ids: each distinct pre-token in the corpus is tokenized once."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from hashmark.llm.arrays import (
    build_list_array,
    to_object_array,
    offsets_to_row_indices,
)
from hashmark.llm.corpus import apply_arrow_udf, configure_session, sanitized_text
from hashmark.llm.pre_tokens import PreTokenizer
from hashmark.storage import materialize

COMMON_VOCAB_BYTES = 16 << 20
_FREQUENCY_TYPE = pa.struct({"pre_token": pa.string(), "occurrences": pa.int64()})
_PARTIAL_COUNTS_TYPE = pa.struct(
    {"common_tokens": pa.int64(), "rare": pa.list_(_FREQUENCY_TYPE)}
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_broadcast_bytes: int = COMMON_VOCAB_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a byte-level BPE tokenizer.

    Counts match the ``tokenizers`` library without added special tokens, truncation or padding.
    A special token within the text counts as one token. Null or empty text has zero bytes and zero
    tokens. Rows with null or duplicate ids are counted independently.

    Each document's pre-token frequencies are joined to the subword counts in two steps. The most
    frequent pre-tokens, up to ``max_broadcast_bytes``, are broadcast and summed map-side, so hot keys
    are never shuffled. The rest go through a regular join. ``tokenizer_file`` is read only on
    the driver.
    """
    spark = configure_session(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    pre_tokenizer = PreTokenizer(tokenizer_json)
    vocabulary = materialize(
        _with_subword_counts(_count_pre_tokens(docs, pre_tokenizer), tokenizer_json),
        "pre-tokens",
    )
    common_vocab = spark.sparkContext.broadcast(
        _collect_most_frequent(vocabulary, max_broadcast_bytes)
    )

    partial_counts_col = apply_arrow_udf(
        lambda texts: _count_batch_tokens(texts, pre_tokenizer, common_vocab.value),
        _PARTIAL_COUNTS_TYPE,
        sanitized_text(),
    )
    n_bytes = F.octet_length(sanitized_text()).cast("long")
    row_id = F.monotonically_increasing_id()
    partial_counts = materialize(
        docs.select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            partial_counts_col.alias("tally"),
            row_id.alias("row"),
        ),
        "token-tallies",
    )
    common_vocab.unpersist()
    rare_counts = (
        partial_counts.select("row", F.inline("tally.rare"))
        .join(vocabulary.select("pre_token", "pieces"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("occurrences") * F.col("pieces")).alias("rare_tokens"))
    )
    return partial_counts.join(rare_counts, "row", "left").selectExpr(
        "doc_id",
        "n_bytes",
        "tally.common_tokens + coalesce(rare_tokens, 0) AS n_tokens",
    )


def _count_pre_tokens(docs: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pre_tokens, _ = pre_tokenizer.split(batch["text"])
            occurrences = np.bincount(pre_tokens.indices.to_numpy())
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.dictionary.cast(pa.string()),
                    "occurrences": occurrences,
                }
            )

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "pre_token string, occurrences long"
    )
    return partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _with_subword_counts(frequencies: DataFrame, tokenizer_json: str) -> DataFrame:
    @F.arrow_udf("int")
    def count_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special_tokens = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        to_byte_level = ByteLevel().normalize_str
        tokenize = tokenizer.model.tokenize
        for batch in batches:
            counts = (
                1 if text in special_tokens else len(tokenize(to_byte_level(text)))
                for text in to_object_array(batch)
            )
            yield pa.array(counts, pa.int32())

    return frequencies.withColumn("pieces", count_subwords("pre_token"))


def _collect_most_frequent(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent pre-tokens that fit in ``max_bytes``, in whole log-frequency buckets (at most 512)."""
    frequency_bucket = F.floor(8 * F.log2("occurrences"))
    bucket_sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(F.octet_length("pre_token") + 8))
        .collect()
    )
    cutoff_bucket, total_bytes = -1, 0
    for bucket, n_bytes in sorted(bucket_sizes, reverse=True):
        total_bytes += n_bytes
        if total_bytes > max_bytes:
            cutoff_bucket = bucket
            break
    return (
        vocabulary.filter(frequency_bucket > cutoff_bucket)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_batch_tokens(
    texts: pa.Array, pre_tokenizer: PreTokenizer, common_vocab: pa.Table
) -> pa.StructArray:
    """Return each text's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    pre_tokens, offsets = pre_tokenizer.split(texts)
    batch_vocab = pre_tokens.dictionary.cast(pa.string())
    packed_keys, occurrences = np.unique(
        offsets_to_row_indices(offsets) << 32 | pre_tokens.indices.to_numpy(),
        return_counts=True,
    )
    rows = packed_keys >> 32
    ids = packed_keys & 0xFFFFFFFF

    # Build the hash table over the batch's pre-tokens, which are the smaller side.
    batch_indices = pc.index_in(common_vocab["pre_token"], batch_vocab)
    subword_counts_by_id = np.full(len(batch_vocab), -1)
    subword_counts_by_id[batch_indices.drop_null().to_numpy()] = (
        common_vocab["pieces"].filter(batch_indices.is_valid()).to_numpy()
    )
    subword_counts = subword_counts_by_id[ids]
    is_rare = subword_counts < 0
    common_token_counts = np.bincount(
        rows, np.maximum(subword_counts, 0) * occurrences, len(texts)
    ).astype(np.int64)
    rare_frequencies = pa.StructArray.from_arrays(
        [batch_vocab.take(ids[is_rare]), occurrences[is_rare]], type=_FREQUENCY_TYPE
    )
    return pa.StructArray.from_arrays(
        [
            common_token_counts,
            build_list_array(rows[is_rare], rare_frequencies, len(texts)),
        ],
        type=_PARTIAL_COUNTS_TYPE,
    )
