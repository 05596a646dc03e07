"""Tests for deduplicating repeated sentence spans."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import queries
from hashmark.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.builders import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, sort_rows, random_text

PASSAGE = " ".join(f"{random_text(size, size)}." for size in (9, 14, 12, 11, 1, 2))


@settings(max_examples=200)
@given(st.lists(st.integers(1, 35), max_size=8))
def test_spans_fully_cover_eligible_passages_and_skip_others(word_counts):
    is_eligible = (len(word_counts) >= 3 and sum(word_counts) >= 20) or sum(
        word_counts
    ) >= 30
    covered_indices = {
        i for start, stop in SpanRule().runs(word_counts) for i in range(start, stop)
    }
    assert covered_indices == set(range(len(word_counts) if is_eligible else 0))


def test_removal_matches_sequential_scan_in_doc_id_order(spark):
    rng, seen, expected = random.Random(0), set(), []
    texts = [
        [f"s{rng.randrange(9)}. " for _ in range(rng.randrange(25))] for _ in range(60)
    ]
    for doc_id, sentences in enumerate(texts):
        removed = set()
        for start in range(len(sentences) - 2):
            if tuple(sentences[start : start + 3]) in seen:
                removed.update(range(start, start + 3))
            seen.add(tuple(sentences[start : start + 3]))
        expected.append(
            (
                doc_id,
                len(removed),
                "".join(
                    sentence for i, sentence in enumerate(sentences) if i not in removed
                ),
            )
        )
    docs_df = documents(spark, reversed(list(enumerate(map("".join, texts)))))
    result_df = remove_repeated_spans(
        docs_df, SpanRule(sentences=3, min_words=1, long_words=99)
    )
    assert values(result_df, "doc_id", "n_removed", "clean_text") == expected


def test_removes_only_later_occurrences_of_a_passage(spark):
    sentence = random_text(55, "one sentence")
    long_text = ". ".join(random_text(10, seed) for seed in range(100, 10_100))
    cases = [
        (20, f"Intro é. {PASSAGE}", None),
        (20, f"Intro é. {PASSAGE}", None),
        (None, PASSAGE, None),
        (21, f"Größe 🏈!\n{PASSAGE.upper().replace(' ', '  ')}\nEnd", "Größe 🏈!\nEnd"),
        (22, f"{sentence}\nYes. No. Maybe.", None),
        (23, f"Yes. No. Maybe.\n{sentence}", "Yes. No. Maybe.\n"),
        (24, f"{long_text}. {PASSAGE}", f"{long_text}. "),
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    result_df = remove_repeated_spans(documents(spark, [case[:2] for case in cases]))
    assert values(result_df, "doc_id", "clean_text") == sort_rows(
        (doc_id, clean_text or text or "") for doc_id, text, clean_text in cases
    )


def test_detects_passage_at_any_offset_in_unpunctuated_text(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        prefix, suffix = (
            random_text(rng.randrange(40), (doc_id, side), "uvwxyz")
            for side in range(2)
        )
        rows.append((doc_id, f"İ {prefix} {random_text(48, doc_id // 2)} {suffix}"))
    result_rows = values(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text", "clean_text"
    )
    assert all(clean_text == text for _, text, clean_text in result_rows[::2])
    for doc_id, text, clean_text in result_rows[1::2]:
        removed_words = set(text.split()) - set(clean_text.split())
        assert len(removed_words) >= 20 and removed_words <= set(
            random_text(48, doc_id // 2).split()
        )


def test_deduplicates_long_runs_of_a_single_word(spark):
    result_df = remove_repeated_spans(
        documents(spark, [(1, "buy " * 5000 + "now"), (2, "buy " * 19)])
    )
    (_, cleaned_spam), (_, short_text) = values(result_df, "doc_id", "clean_text")
    assert (
        cleaned_spam.startswith("buy")
        and cleaned_spam.endswith("now")
        and len(cleaned_spam.split()) < 20
    )
    assert short_text == "buy " * 19


def test_empty_input_returns_no_rows(spark):
    assert values(remove_repeated_spans(documents(spark, [])), "doc_id") == []


def test_job_empties_text_of_later_exact_duplicates(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    result_pdf = (
        queries.repeated_passages(spark, small_data)
        .join(docs_df, "doc_id")
        .toPandas()
        .sort_values("doc_id")
    )
    duplicates_pdf = result_pdf[
        result_pdf.duplicated("text") & (result_pdf["text"].str.split().str.len() >= 30)
    ]
    assert len(duplicates_pdf) and (duplicates_pdf["clean_text"] == "").all()
    assert (result_pdf["removed_chars"] > 0).equals(
        result_pdf["has_repeats"]
    ) and result_pdf["has_repeats"].mean() < 0.3
