"""Save and load trained classifiers, so later crawls are scored consistently and need no labels."""

import io

import numpy as np
from pyspark.sql import SparkSession

from hashmark.llm.language import LanguageModel
from hashmark.llm.toxicity import ToxicityModel
from hashmark.storage import Location


def save_model(
    spark: SparkSession, model: LanguageModel | ToxicityModel, path: str
) -> None:
    """Write the model's arrays to a new NumPy archive on any file system that Spark can access."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **vars(model))
    Location(spark, path).write_bytes(archive.getvalue())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    arrays = _load_arrays(spark, path)
    if "ngrams" not in arrays:
        raise ValueError(
            f"{path} holds weights by hash bucket, not by n-gram; train the model again"
        )
    languages = tuple(arrays["languages"].tolist())
    piece_length = int(arrays["piece_length"])
    return LanguageModel(
        languages,
        arrays["ngrams"],
        arrays["weight_rows"],
        arrays["weights"],
        piece_length,
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    arrays = _load_arrays(spark, path)
    return ToxicityModel(
        arrays["ngrams"], arrays["weights"], float(arrays["intercept"])
    )


def _load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(
        np.load(io.BytesIO(Location(spark, path).read_bytes()), allow_pickle=False)
    )
