"""Five-stage pipeline that builds a training mix from crawled documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages accept empty input, and all but the last preserve the input columns. See the operators in
``hashmark.llm`` for how nulls, duplicate rows and ties are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT [--work-dir WORK]
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark import build_session
from hashmark.llm.corpus import read_table, spread, text_key, sanitized_text
from hashmark.llm.decontamination import drop_contaminated
from hashmark.llm.language import filter_by_language_score, train_language_model
from hashmark.llm.line_dedup import drop_shared_lines
from hashmark.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_weight,
    explode_copies,
    word_count,
)
from hashmark.llm.near_duplicates import drop_near_duplicates
from hashmark.llm.queries import SOURCE_WEIGHTS
from hashmark.storage import (
    Location,
    materialize,
    release,
    scratch_scope,
    write_and_reload,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low language score, using a model trained on the ``lang`` labels."""
    docs = spread(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its first document and recompute ``n_chars``. Texts may become empty."""
    deduplicated_df = drop_shared_lines(spread(docs))
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_near_duplicates(spread(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return drop_contaminated(spread(docs), read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``. Documents with no words are never sampled."""
    sized_df = spread(docs).withColumn("size", word_count(sanitized_text()))
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    mixed_df = mix_sources(
        sized_df,
        weights,
        prose_weight(sanitized_text()),
        identity=("doc_id", text_key()),
    )
    return explode_copies(mixed_df).drop("copies", "taken")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build the training mix from ``documents``, materializing intermediate results as Parquet in shared storage.

    Once a stage's output is written, its scratch files and the previous stage's output are deleted.
    If ``work_dir`` is set, outputs are retained there, and a rerun on the same tables resumes after the
    last completed stage. Use a separate ``work_dir`` for different input tables.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for name, stage in cleaning_stages:
        attempts_dir = Location(spark, work_dir) / name if work_dir else None
        if attempts_dir and (completed_path := _find_completed_attempt(attempts_dir)):
            docs = spark.read.parquet(completed_path)
            continue
        with scratch_scope() as results:
            stage_df, previous_df = stage(spark, docs, sf_dir), docs
            docs = (
                write_and_reload(stage_df, attempts_dir / uuid.uuid4().hex)
                if attempts_dir
                else materialize(stage_df, name)
            )
            results.append(docs)
        release(previous_df)
    return last_stage(spark, docs, sf_dir)


def _find_completed_attempt(attempts_dir: Location) -> str | None:
    """Return the path of an attempt with a ``_SUCCESS`` marker, if any. Incomplete attempts are left in place."""
    return min(
        (
            attempt.path
            for attempt in attempts_dir.children()
            if (attempt / "_SUCCESS").exists()
        ),
        default=None,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn crawled documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's result, so that a rerun resumes",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.work_dir).write.parquet(
        arguments.output
    )
