"""Detect and redact PII: patterns find candidate spans, checksums validate them and context words adjust their score."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from hashmark.llm.arrays import to_object_array
from hashmark.llm.corpus import apply_arrow_udf, configure_session, sanitized_text

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 48
SUPPORT, DOUBT = 0.35, 0.25
# Context words suggesting that a number identifies an item rather than a person.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku tracking version".split()
)

PII_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")

SpanFinder = Callable[[str], Iterable[tuple[int, int]]]


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``hint`` is a cheap RE2 prefilter that must match every text containing such data. Spans that pass
    ``confirm`` get ``score`` as their base score. If ``certain`` is set, they are reported regardless of score.
    """

    kind: str
    hint: str
    propose: SpanFinder
    confirm: Callable[[str], bool]
    score: float
    context_words: str
    certain: bool = False


def matches(pattern: str) -> SpanFinder:
    """Return a span finder for the leftmost non-overlapping matches of ``pattern``."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Find each email domain, then its local part. Matching left to right would take quadratic time on a long word."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def is_card(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether ``value`` has 15 to 34 non-space characters and passes the ISO 13616 mod-97 check."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(value: str) -> bool:
    """Return whether a nine-digit ``value`` passes the 3-7-1 checksum for US bank routing numbers."""
    return (
        sum(weight * int(digit) for weight, digit in zip((3, 7, 1) * 3, value)) % 10
        == 0
    )


def is_social_security_number(value: str) -> bool:
    """Return whether the area, group and serial numbers are in the valid SSN ranges."""
    area, group, serial = map(int, re.split("[ -]", value))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Validate an IPv6 address, requiring at least three explicit groups to exclude source code like ``a::b``."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


_CARD_CONTEXT_WORDS = (
    "amex card carte credit cvv debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = "call cell fax handy mobile móvil phone portable tel telefon telephone teléfono téléphone"
_IP_CONTEXT_WORDS = "address adresse client dirección host ip ipv login server"
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        email_spans,
        bool,
        0.85,
        "contact correo courriel email kontakt mail",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "card",
        "([0-9][ -]?){13}",
        matches(r"[0-9](?:[ -]?[0-9])++"),
        is_card,
        0.75,
        _CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_phone,
        0.65,
        _PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        matches(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b"
        ),
        is_iban,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    # A card number followed by its expiry date or security code is too long for the plain card pattern.
    Recognizer(
        "grouped_card",
        "([0-9][ -]?){17}",
        matches(r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
        is_card,
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        ":[0-9A-Fa-f]{0,4}:",
        matches(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"),
        is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        "[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        matches(r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])"),
        is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "routing_number",
        "[0-9]{9}",
        matches(r"\b[0-9]{9}\b"),
        is_routing_number,
        0.3,
        "aba bank routing wire",
    ),
    Recognizer(
        "local_phone",
        "([0-9][ ()./-]{0,2}){9}",
        matches(
            r"(?<![\w+])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0(?:[ ./-]?[0-9]){8,11})(?!\w)"
        ),
        is_phone,
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``personal_spans`` to ``docs``, and a ``redacted_text`` with each span replaced by ``[KIND]``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` from
    0 to 1. Spans are ordered by recognizer and then by start. Spans from ``certain`` recognizers are
    always reported and may overlap. All others must reach ``min_score`` and not be fully covered by
    earlier spans. A candidate that fails validation is discarded entirely.

    Each row is processed independently, in linear time and without a shuffle. A null text has no
    spans and its redacted text is empty.
    """
    configure_session(docs.sparkSession)
    spans = apply_arrow_udf(
        lambda texts: _scan_batch(texts, recognizers, min_score),
        PII_SPANS_TYPE,
        sanitized_text(),
    )
    return docs.withColumn("personal_spans", spans).withColumn(
        "redacted_text", _redacted_text()
    )


def _scan_batch(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> pa.Array:
    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    prefilter = "|".join(f"(?:{recognizer.hint})" for recognizer in recognizers)
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
    candidates = texts.take(rows)
    hint_masks = [
        pc.match_substring_regex(candidates, recognizer.hint).to_pylist()
        for recognizer in recognizers
    ]
    for row, text, *hint_matches in zip(
        rows.to_pylist(), to_object_array(candidates), *hint_masks
    ):
        matched_recognizers = [
            recognizer
            for recognizer, is_match in zip(recognizers, hint_matches)
            if is_match
        ]
        spans_by_row[row] = list(_find_spans(text, matched_recognizers, min_score))
    return pa.array(spans_by_row, PII_SPANS_TYPE)


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> Iterator[tuple[str, int, int, float]]:
    covered = bytearray(len(text))
    for recognizer in recognizers:
        for start, end in recognizer.propose(text):
            if not recognizer.confirm(text[start:end]):
                continue
            score = _score_span(text, start, end, recognizer)
            if recognizer.certain or (score >= min_score and 0 in covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                yield recognizer.kind, start, end, score


def _score_span(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
    words = set(_WORD_PATTERN.findall(context.lower()))
    has_positive_context = not words.isdisjoint(recognizer.context_words.split())
    has_negative_context = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            1.0,
            max(
                0.0,
                recognizer.score
                + SUPPORT * has_positive_context
                - DOUBT * has_negative_context,
            ),
        ),
        6,
    )


def _redacted_text() -> Column:
    def redact(text: str, spans: list[dict]) -> str:
        parts, position = [], 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= position:
                parts += text[position : span["start"]], f"[{span['kind'].upper()}]"
            position = max(position, span["end"])
        return "".join(parts) + text[position:]

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact, to_object_array(texts), spans.to_pylist()), pa.string()
        )

    return apply_arrow_udf(
        redact_batch, pa.string(), sanitized_text(), "personal_spans"
    )
