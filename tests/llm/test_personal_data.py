"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re
import time

import pyarrow.parquet as pq

from hashmark.llm import queries
from hashmark.llm.personal_data import find_personal_data
from tests.builders import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, sort_rows

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            extract_digits(
                "".join(
                    str(digit << i % 2)
                    for i, digit in enumerate(extract_digits(text)[::-1])
                )
            )
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_context_independent_pii_types_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [*"@@...-+ ()_a01é🏈٣\n", "255", "256", "007", "b.c", "1.2", "@d.e"]
    fragments += [CARD_NUMBER, "4222222222222", "+49 30", "1234567"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)),
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    rows = find_personal_data(docs_df).select("text", "personal_spans").collect()
    assert len(rows) == len(texts) and {
        span.kind for row in rows for span in row.personal_spans
    } >= set(REFERENCE_RULES)
    for text, spans in rows:
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == reference_spans(text)


def test_other_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "é DE89 3704 0044 0532 0130 00, GB82WEST12345698765432": "é [IBAN], [IBAN]",
        "GB83WEST12345698765432": None,
        "SSN: 219-09-9999": "SSN: [SSN]",
        "219-09-9999": None,
        "SSN: 666-09-9999": None,
        "call (212) 555-0142": "call [LOCAL_PHONE]",
        "scores 212 555 0142": None,
        "routing 123456780": "routing [ROUTING_NUMBER]",
        "routing 123456781": None,
        f"Visa {CARD_NUMBER} 1230 123": "Visa [GROUPED_CARD] 1230 123",
        "from 2001:db8::8a2e:7334 at 12:30:45, std::cab": "from [IPV6] at 12:30:45, std::cab",
        "root@10.0.0.1 🏈": "[EMAIL] 🏈",
    }
    result_df = find_personal_data(documents(spark, enumerate(cases)))
    assert dict(values(result_df, "text", "redacted_text")) == {
        text: redacted or text for text, redacted in cases.items()
    }


def test_context_words_adjust_score_without_dropping_context_independent_spans(spark):
    result_df = find_personal_data(
        documents(spark, enumerate(["version 1.2.3.4", "1.2.3.4", "server 1.2.3.4"]))
    )
    assert values(result_df, "doc_id", "personal_spans.score") == [
        (0, [0.35]),
        (1, [0.6]),
        (2, [0.95]),
    ]


def test_scans_long_adversarial_texts_in_linear_time(spark):
    texts = [
        f"{fragment * 500_000} @ 1.2 a@b.cd"
        for fragment in ("a", "1", "1 ", "a@", "+1", "a:", "@a-")
    ]
    start_time = time.monotonic()
    result_df = find_personal_data(documents(spark, enumerate(texts)))
    assert values(result_df, "personal_spans.kind") == [["email"]] * len(texts)
    assert time.monotonic() - start_time < 60


def test_empty_input_returns_no_rows(spark):
    assert values(find_personal_data(documents(spark, [])), "redacted_text") == []


def test_job_counts_and_hashes_context_independent_spans(spark, small_data):
    def build_expected_row(doc: dict) -> tuple:
        spans = reference_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            doc["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
            digest,
        )

    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    report_df = queries.personal_data_report(spark, small_data)
    assert values(report_df.drop("spans", "scores")) == sort_rows(
        map(build_expected_row, docs)
    )
