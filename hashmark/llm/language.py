"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel of two texts is the number of character n-grams they share, across all orders, divided
by the geometric mean of their n-gram counts (Popescu and Ionescu, 2013). N-grams are identified by
54-bit hashes, because a long text in a large alphabet would saturate a fixed table of hash buckets.
The Nystroem approximation restricts the solution to the span of a few landmark texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.llm.arrays import (
    hash_character_ngrams,
    find_character_starts,
    build_string_array,
    distinct,
    iter_batch_slices,
    get_utf8_buffers,
)
from hashmark.llm.corpus import (
    apply_arrow_udf,
    configure_session,
    temp_column_name,
    text_key,
    deterministic_uniform,
    sanitized_text,
    expand_struct,
)
from hashmark.storage import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
NGRAM_BITS = 54
NUM_LANDMARKS = 256
ROWS_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 1_024
RIDGE_PENALTY = 0.05
MIN_SCORE = 0.3
# Raw scores sum to about 1 for a known language. Flooring their sum at this value keeps weak matches low-confidence.
MIN_EVIDENCE = 0.5

_BATCH_ROWS = 1 << 13
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Row ``weight_rows[i]`` of ``weights`` holds the per-language weights of ``ngrams[i]``.

    ``ngrams`` holds the sorted n-gram hashes of all landmarks. A row sums the coefficients of the landmarks containing
    the n-gram, so n-grams found in the same landmarks share a row. ``piece_length`` is the median landmark length.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    piece_length: int


@dataclass(frozen=True)
class _LandmarkIndex:
    """An inverted index. Row ``holder_rows[i]`` of ``holders`` is a bitmap of the landmarks with hash ``ngrams[i]``."""

    ngrams: np.ndarray
    holder_rows: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray

    def kernel(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the kernel between each landmark and a text, given the text's distinct ``ngrams``."""
        rows = self.holder_rows[_find_ngram_indices(ngrams, self.ngrams)]
        overlap_counts = sum(
            bits.sum(axis=0, dtype=np.uint32) for bits in self._unpacked(rows)
        )
        return overlap_counts / np.sqrt(self.sizes * len(ngrams))

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Sum the normalised ``coefficients`` of the landmarks in each row of ``holders``."""
        scaled = coefficients / np.sqrt(self.sizes)[:, None]
        rows = np.arange(len(self.holders))
        return np.vstack(
            [(bits @ scaled).astype(np.float32) for bits in self._unpacked(rows)]
        )

    def _unpacked(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(rows), _BATCH_ROWS):
            yield np.unpackbits(
                self.holders[rows[start : start + _BATCH_ROWS]],
                axis=1,
                count=len(self.sizes),
            )


def train_language_model(
    labelled: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    landmarks: int = NUM_LANDMARKS,
    ridge: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a one-vs-rest regression for each value of ``lang``, using only ``text`` for features.

    Languages with more than ``rows_per_language`` rows are downsampled to about that many by a hash of
    id and text. The ``landmarks`` are split evenly across languages. Rows with no language or no letters
    are ignored; if none remain, the model is empty. The normal equations are aggregated on the executors,
    so the driver collects only the landmarks' n-grams and a matrix quadratic in the number of landmarks.
    """
    configure_session(labelled.sparkSession)
    sample = materialize(
        _balanced_sample(labelled, rows_per_language), "language-sample"
    )
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (),
            np.zeros(0, np.int64),
            np.zeros(0, np.int32),
            np.zeros((0, 0), np.float32),
            1,
        )

    ngram_sets, lengths = _select_landmarks(sample, max(1, landmarks // len(languages)))
    index = _build_landmark_index(ngram_sets)
    gram, moments = np.hsplit(
        _compute_normal_equations(sample, index, languages), [len(ngram_sets)]
    )
    landmark_kernel = np.array([index.kernel(ngram_set) for ngram_set in ngram_sets])
    weights = index.weights(
        np.linalg.lstsq(gram + ridge * landmark_kernel, moments, rcond=1e-10)[0]
    )
    return LanguageModel(
        languages, index.ngrams, index.holder_rows, weights, int(np.median(lengths))
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language, ``lang_pred``, and its share of the positive raw scores, ``score``.

    The score is low for mixed-language text and unknown languages. Rows are scored independently,
    without a shuffle. Ties go to the language that sorts first. A text that is null or has no
    letters is labelled ``und`` with score 0, as is every text if the model is empty.

    Kernel values shrink as a text grows longer than the landmarks, regardless of language. A long text
    with low raw scores is therefore split into landmark-length chunks and scored by their mean.
    """
    return expand_struct(
        docs,
        apply_arrow_udf(
            lambda texts: _predict(texts, model), _PREDICTION_TYPE, sanitized_text()
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, that have a predicted language with a score of at least ``min_score``.

    An empty model cannot score texts, so every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(_LETTER_PATTERN))
    prediction_col = temp_column_name("prediction")
    scored = docs.withColumn(
        prediction_col,
        apply_arrow_udf(
            lambda texts: _predict(texts, model), _PREDICTION_TYPE, sanitized_text()
        ),
    )
    score = F.col(prediction_col)["score"]
    return scored.filter((score > 0) & (score >= min_score)).drop(prediction_col)


def _balanced_sample(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, which cannot all be languages"
        )
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts
            for value in (lang, rows_per_language / count)
        )
    )
    is_sampled = (
        deterministic_uniform("doc_id", text_key())
        < fractions.cast("map<string, double>")[F.col("lang")]
    )
    return (
        labelled.filter(is_sampled)
        .select("lang", sanitized_text().alias("text"))
        .filter(F.col("text").rlike(_LETTER_PATTERN))
    )


def _select_landmarks(
    sample: DataFrame, max_per_language: int
) -> tuple[list[np.ndarray], list[int]]:
    """Return the n-gram sets and lengths of up to ``max_per_language`` distinct texts per language."""

    def serialize_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_set.tobytes() for ngram_set in _iter_ngram_sets(texts)])

    keyed = sample.withColumn("key", text_key())
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    landmark_keys = (
        keyed.select("lang", "key")
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_per_language)
    )
    texts = keyed.join(
        F.broadcast(landmark_keys), ["lang", "key"], "left_semi"
    ).dropDuplicates(["key"])
    rows = sorted(
        texts.select(
            "key",
            F.length("text"),
            apply_arrow_udf(serialize_ngrams, pa.binary(), "text"),
        ).collect()
    )
    return [np.frombuffer(ngrams, np.int64) for _, _, ngrams in rows], [
        length for _, length, _ in rows
    ]


def _build_landmark_index(ngram_sets: Sequence[np.ndarray]) -> _LandmarkIndex:
    ngrams = distinct(np.concatenate(ngram_sets))
    bitmap_bytes = (len(ngram_sets) + 7) // 8
    bitmaps = np.zeros((len(ngrams), bitmap_bytes), np.uint8)
    for landmark, ngram_set in enumerate(ngram_sets):
        bitmaps[np.searchsorted(ngrams, ngram_set), landmark // 8] |= (
            0x80 >> landmark % 8
        )
    _, unique_indices, rows = np.unique(
        bitmaps.view(f"V{bitmap_bytes}").ravel(), return_index=True, return_inverse=True
    )
    return _LandmarkIndex(
        ngrams,
        rows.astype(np.int32),
        bitmaps[unique_indices],
        np.array([len(ngram_set) for ngram_set in ngram_sets]),
    )


def _compute_normal_equations(
    sample: DataFrame, landmarks: _LandmarkIndex, languages: Sequence[str]
) -> np.ndarray:
    """Return ``[K'K | K'Y]``, where ``K`` is the sample-by-landmark kernel and ``Y`` the one-hot language labels."""
    shape = (len(landmarks.sizes), len(landmarks.sizes) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            kernel = np.array(
                [
                    landmarks.kernel(ngram_set)
                    for ngram_set in _iter_ngram_sets(batch["text"])
                ]
            )
            sums += kernel.T @ np.hstack(
                [kernel, labels[:, None] == np.arange(len(languages))]
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        sample.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cells.toArrow().sort_by("cell").column(1).to_numpy().reshape(shape)


def _iter_ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct n-gram hashes of each text."""
    hash_mask = (1 << NGRAM_BITS) - 1
    for rows in iter_batch_slices(
        texts, max_bytes=32 << 10, max_rows=1 << (63 - NGRAM_BITS)
    ):
        keys_by_order = hash_character_ngrams(texts[rows], NGRAM_ORDERS, NGRAM_BITS)
        packed_keys = distinct(
            np.concatenate([distinct(packed_keys) for packed_keys in keys_by_order])
        )
        packed_keys = packed_keys[packed_keys & hash_mask != 0]
        yield from np.split(
            packed_keys & hash_mask,
            np.searchsorted(
                packed_keys, np.arange(1, rows.stop - rows.start) << NGRAM_BITS
            ),
        )


def _find_ngram_indices(ngrams: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of ``ngrams`` in the sorted ``vocabulary``, skipping any that are missing."""
    indices = np.searchsorted(vocabulary, ngrams)
    return indices[vocabulary.take(indices, mode="clip") == ngrams]


def _compute_language_scores(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the raw regression scores, with one row per text and one column per language."""
    raw_scores = np.zeros((len(texts), len(model.languages)))
    for row, ngram_set in enumerate(_iter_ngram_sets(texts)):
        weights = model.weights.take(
            model.weight_rows[_find_ngram_indices(ngram_set, model.ngrams)], axis=0
        )
        raw_scores[row] = np.full(len(weights), len(ngram_set) ** -0.5) @ weights
    return raw_scores


def _split_text(text: pa.Array, n_chunks: int) -> pa.Array:
    """Split a single text into ``n_chunks`` chunks of near-equal character length."""
    data = get_utf8_buffers(text)[0]
    starts = find_character_starts(data)
    return build_string_array(
        data,
        np.append(starts[np.arange(n_chunks) * len(starts) // n_chunks], len(data)),
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    label_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        raw_scores = _compute_language_scores(texts, model)
        n_chunks = pc.utf8_length(texts).to_numpy() // model.piece_length
        for row in np.flatnonzero(
            (n_chunks > 1) & (np.maximum(raw_scores, 0).sum(axis=1) < MIN_EVIDENCE)
        ):
            raw_scores[row] = _compute_language_scores(
                _split_text(texts[row : row + 1], n_chunks[row]), model
            ).mean(axis=0)
        positive_scores = np.maximum(raw_scores, 0)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, raw_scores.argmax(axis=1), label_indices)
        scores = (
            has_letter
            * positive_scores.max(axis=1)
            / np.maximum(positive_scores.sum(axis=1), MIN_EVIDENCE)
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
    return pa.StructArray.from_arrays([labels, scores], type=_PREDICTION_TYPE)
