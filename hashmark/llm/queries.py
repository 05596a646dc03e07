"""Named queries that run each operator over a full table and return one summary row per document.

Each query takes ``(spark, data_dir)`` and reads ``data_dir/<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.corpus import read_table, spread, text_key, sanitized_text
from hashmark.llm.decontamination import find_contamination
from hashmark.llm.language import identify_language, train_language_model
from hashmark.llm.line_dedup import dedup_lines
from hashmark.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_weight,
    word_count,
)
from hashmark.llm.near_duplicates import near_duplicate_groups
from hashmark.llm.personal_data import RECOGNIZERS, find_personal_data
from hashmark.llm.repeated_spans import remove_repeated_spans
from hashmark.llm.token_counts import count_tokens
from hashmark.llm.toxicity import score_toxicity, train_toxicity_model
from hashmark.llm.vector_duplicates import vector_duplicate_groups
from hashmark.storage import materialize

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 512-token context window."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, training on 75% of the labels and holding out the rest for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix with round-robin source weights of 5, 2, 1."""
    derived_columns = {
        "size": word_count(sanitized_text()),
        "quality": prose_weight(sanitized_text()),
        "text_key": text_key(),
    }
    doc_stats = (
        _read_documents(spark, data_dir)
        .withColumns(derived_columns)
        .select("doc_id", "source", *derived_columns)
    )
    doc_stats = materialize(doc_stats, "document-sizes")
    mixed = mix_sources(
        doc_stats,
        assign_round_robin_weights(doc_stats, SOURCE_WEIGHTS),
        F.col("quality"),
        identity=("doc_id", "text_key"),
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "quality",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and holding out the rest for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = train_language_model(docs.filter(~is_held_out))
    return identify_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlap size, matched items and matched spans."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_struct_array(F.col("hit_spans"), "start", "end").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentences that duplicate an earlier passage and return each document's clean text and removed spans."""
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_removed",
        (F.length(sanitized_text()) - F.length("clean_text"))
        .cast("long")
        .alias("removed_chars"),
        (F.col("n_removed") > 0).alias("has_repeats"),
        _format_struct_array(F.col("removed_spans"), "start", "end").alias("spans"),
        "clean_text",
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return per-document line counts and a hash of the remaining text."""
    deduplicated = dedup_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 75% Jaccard similarity of five-word shingles and flag one to keep per group."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).drop("text_key")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, duplicate group and keep flag at a cosine similarity threshold of 0.9."""
    return vector_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the high-confidence kinds, plus all detected spans."""
    spans = F.col("personal_spans")
    high_confidence_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(
            _format_struct_array(
                filter_by_kind(*high_confidence_kinds), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_struct_array(spans, "kind", "start", "end").alias("spans"),
        _format_struct_array(spans, "score").alias("scores"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_struct_array(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and elements with commas."""
    return F.array_join(
        F.transform(
            structs, lambda item: F.concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
