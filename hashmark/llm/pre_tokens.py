"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

A pre-token is a special token, an English contraction, a run of letters, digits or other symbols
with its leading space, or a run of whitespace. BPE merges never cross pre-token boundaries.
"""

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from hashmark.llm.arrays import (
    find_character_starts,
    decode_code_points,
    build_string_array,
    get_utf8_buffers,
)

UNKNOWN, LETTER, DIGIT, SYMBOL, WHITE = range(5)
# Contraction suffixes that byte-level pre-tokenizers split off.
CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Splits texts at the same boundaries as the tokenizer described by the JSON ``definition``."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or config.get("normalizer")
            or any(
                token[option]
                for token in added_tokens
                for option in ("lstrip", "rstrip", "single_word")
            )
        ):
            raise ValueError(
                "expected a byte-level tokenizer that neither normalises, pads nor strips its input"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = (
            re.compile("|".join(map(re.escape, special_tokens)))
            if special_tokens
            else None
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offset into that array."""
        data, _ = get_utf8_buffers(texts)
        code_points, offsets = decode_code_points(texts)
        batch_text = str(data, "utf-8")
        special_spans = self._special_spans(batch_text, offsets)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans.ravel()] = True

        is_start = is_hard_boundary | _find_run_boundaries(
            code_points, is_hard_boundary
        )
        for match in CONTRACTION_PATTERN.finditer(batch_text):
            start, end = match.span()
            if is_start[start] and not is_hard_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        starts = np.flatnonzero(is_start[:-1])
        pre_tokens = build_string_array(
            data, np.append(find_character_starts(data)[starts], len(data))
        )
        return pre_tokens.dictionary_encode(), np.searchsorted(starts, offsets)

    def _special_spans(self, batch_text: str, offsets: np.ndarray) -> np.ndarray:
        text_spans = zip(offsets[:-1], offsets[1:]) if self._special else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(batch_text, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _find_run_boundaries(
    code_points: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Mark character class changes. The last whitespace character before a run is split off, joining the run if it is a space."""
    classes = _classify_characters(code_points)
    precedes_run = (
        (classes[:-1] == WHITE) & (classes[1:] != WHITE) & ~is_hard_boundary[1:-1]
    )
    boundaries = np.zeros(len(is_hard_boundary), bool)
    boundaries[1:-1] = (classes[1:] != classes[:-1]) & ~(
        precedes_run & (code_points[:-1] == ord(" "))
    )
    boundaries[:-2] |= precedes_run
    return boundaries


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify each character by probing the tokenizer library, so that results match its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    probes = {LETTER: "a", DIGIT: "0", SYMBOL: "!"}
    counts = np.bincount(code_points)
    class_lookup = np.full(len(counts), UNKNOWN, np.uint8)
    for code_point in np.flatnonzero(counts):
        matching_classes = (
            kind
            for kind, probe in probes.items()
            if len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) < 2
        )
        class_lookup[code_point] = next(matching_classes, WHITE)
    return class_lookup[code_points]
