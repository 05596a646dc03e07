"""Tests for cuckoo filters and for batch and incremental line deduplication."""

import numpy as np
import pytest

from hashmark.llm import cuckoo, line_dedup, queries
from hashmark.llm.cuckoo import CuckooFilter
from hashmark.llm.line_dedup import (
    LineIndex,
    dedup_lines,
    drop_shared_lines,
    restored_text,
)
from hashmark.llm.statements import SHARED_LINES_SQL
from tests.builders import make_df, values
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import documents, sort_rows, random_text

FOOTER = "All rights reserved"


def random_hashes(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def test_full_filter_has_no_false_negatives_and_few_false_positives():
    members = random_hashes(cuckoo.CAPACITY, 0)
    cuckoo_filter = CuckooFilter()
    cuckoo_filter.insert(members)
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert (
        cuckoo_filter.contains(members).all()
        and cuckoo_filter.contains(random_hashes(100_000, 1)).mean() < 0.0005
    )
    cuckoo_filter.remove(members[::2])
    assert (
        cuckoo_filter.contains(members[1::2]).all()
        and cuckoo_filter.contains(members[::2]).mean() < 0.0005
    )


def test_bucket_overflow_preserves_fingerprints():
    duplicate_hashes = np.repeat(random_hashes(1, 0), 3 * cuckoo.SLOTS_PER_BUCKET)
    cuckoo_filter = CuckooFilter()
    cuckoo_filter.insert(duplicate_hashes)
    for _ in duplicate_hashes:
        cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
        assert cuckoo_filter.contains(duplicate_hashes).all()
        cuckoo_filter.remove(duplicate_hashes[:1])
    assert not cuckoo_filter.contains(duplicate_hashes).any()


def test_dedup_keeps_lines_only_in_first_document_and_is_reversible(spark):
    long_text = "\n".join(random_text(5, seed) for seed in range(20_000))
    cases = [
        (1, f"{FOOTER}\n{FOOTER}\nnine éééé\nten éééééé", 4, 0, None),
        (1, f"{FOOTER}\n{FOOTER}\nnine éééé\nten éééééé", 4, 0, None),
        (
            2,
            f"\t{FOOTER.upper()} \r\nnine éééé\nten éééééé\nTEN ÉÉÉÉÉÉ\n",
            5,
            2,
            "nine éééé\nTEN ÉÉÉÉÉÉ\n",
        ),
        (3, FOOTER, 1, 1, ""),
        (3, f" {FOOTER}\nonly in one document\nonly in one document", 3, 0, None),
        (4, f"{long_text}\n{FOOTER}", 20_001, 1, long_text),
        (None, FOOTER, 1, 0, None),
        (5, None, 1, 0, ""),
        (6, "", 1, 0, ""),
    ]
    result = dedup_lines(documents(spark, [case[:2] for case in cases])).withColumn(
        "restored", restored_text()
    )
    assert values(
        result, "doc_id", "restored", "n_lines", "n_dropped", "kept_text"
    ) == sort_rows(
        (
            doc_id,
            text or "",
            num_lines,
            num_dropped,
            text if kept_text is None else kept_text,
        )
        for doc_id, text, num_lines, num_dropped, kept_text in cases
    )


def test_drop_shared_lines_only_modifies_text_column(spark):
    docs = documents(spark, [(1, FOOTER), (2, f"own\n{FOOTER}"), (3, None)])
    assert values(drop_shared_lines(docs)) == values(
        documents(spark, [(1, FOOTER), (2, "own"), (3, None)])
    )
    assert values(drop_shared_lines(docs.limit(0))) == []


def test_incremental_inserts_and_deletes_match_full_rebuild(
    spark, tmp_path, monkeypatch
):
    # Lower the limits to force the index to add shards and replicate its filters.
    monkeypatch.setattr(cuckoo, "CAPACITY", 8)
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 10)
    docs = documents(
        spark,
        [
            (n, f"{FOOTER}\nshared by pair {n // 2}\nthe own line of {n}")
            for n in range(40)
        ],
    )
    initial_index = LineIndex.empty(spark).insert(docs.filter("doc_id >= 31"))
    initial_index.insert(docs.filter("doc_id <= 32")).save(f"{tmp_path}/index")
    index_after_insert = LineIndex.load(spark, f"{tmp_path}/index")
    assert (initial_index.shards, index_after_insert.shards) == (1, 4)

    index_after_delete = index_after_insert.delete(
        make_df(spark, [(0,), (0,), (32,), (777,), (None,)], "doc_id long")
    )
    remaining_docs = docs.filter("doc_id NOT IN (0, 32)")
    assert values(index_after_delete.shared, "n_docs", "owner")[-1] == (38, 1)
    dropped_counts = dict(
        values(index_after_delete.apply(remaining_docs), "doc_id", "n_dropped")
    )
    assert dropped_counts == {
        n: {1: 0, 33: 1}.get(n, 1 + n % 2) for n in range(40) if n not in (0, 32)
    }


def test_loading_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(Exception, match="settings.json"):
        LineIndex.load(spark, str(tmp_path))


def test_shared_lines_job_matches_reference_sql(spark, small_data):
    assert_same_rows(
        queries.shared_lines(spark, small_data), run_sql(SHARED_LINES_SQL, small_data)
    )
