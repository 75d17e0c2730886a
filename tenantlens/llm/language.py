"""Language identification with hyperdimensional vectors.

Every letter has a fixed random vector of +1 and -1. A trigram's vector is the element-wise product
of its letter vectors, each rotated by its position. A text's profile is the sum of its trigram
vectors, and a language's prototype is the sum of its training profiles. The predicted language is
the one whose prototype has the highest cosine similarity to the profile.

The method is from Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from tenantlens.llm.batches import slice_batches
from tenantlens.llm.corpus import sanitized_text, with_struct_fields

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_BLOCK_CHARACTERS = 1 << 20
_TRIGRAM_BATCH_SIZE = 128
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class Prototypes(NamedTuple):
    """Sorted language names and their corresponding unit vectors."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(train_docs: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Fit one prototype per `lang` from `text`, ignoring rows with no language or no letters.

    Each task pre-aggregates its rows, so only one vector per task and language is shuffled. The
    sums are integers, so they do not depend on partitioning. The number of languages is not capped.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64.")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = TrigramEncoder(dimensions), {}
        for batch in slice_batches(batches):
            for language in batch["lang"].unique().to_pylist():
                texts = (
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
                )
                sums[language] = sums.get(language, 0) + encoder.profile(
                    " ".join(texts)
                )
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    totals = (
        train_docs.where("lang IS NOT NULL")
        .select(col("lang").cast("string"), sanitized_text().alias("text"))
        .mapInArrow(sum_profiles, "lang string, vector array<long>")
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"])
        .toArrow()
        .sort_by("lang")
    )
    vectors = totals[1].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return Prototypes(totals["lang"].to_pylist(), unit_vectors)


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred` and its cosine similarity `score` (0 to 1), using only `text`.

    Texts are never truncated. A text that is null or has no letters gets "und" with score 0, as
    does every text when there are no prototypes. Ties are broken by language name. Rows are
    classified independently, so duplicate rows get the same result and empty input gives empty
    output. Existing columns with the same names as the outputs are overwritten.
    """
    languages = prototypes.languages
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(prototypes.vectors)

    def classify(profile: np.ndarray) -> tuple[str, float]:
        if not languages or not profile.any():
            return UNDETERMINED, 0.0
        similarities = broadcast_vectors.value @ (profile / np.linalg.norm(profile))
        return languages[similarities.argmax()], min(1.0, max(0.0, similarities.max()))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        encoder = TrigramEncoder(broadcast_vectors.value.shape[1])
        return pa.array(
            [classify(encoder.profile(text.as_py())) for text in texts],
            _PREDICTION_TYPE,
        )

    return with_struct_fields(docs, predict(sanitized_text()))


class TrigramEncoder:
    """Encodes texts as trigram profiles. Letter vectors are bit-packed, so binding is an XOR."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        # Maps each code point seen so far to a row in `_rotations`. All non-letters map to row 0.
        self._rows = np.full(1 << _CODE_POINT_BITS, -1, np.int32)
        self._letters = {" ": 0}
        self._rotations = self._rotated(" ")

    def profile(self, text: str) -> np.ndarray:
        """Sum the trigram vectors of all words, each lowercased and padded with spaces."""
        padded = f" {text} "
        total = np.zeros(self._dimensions)
        for start in range(0, len(text), _BLOCK_CHARACTERS):
            rows = self._rows_of(padded[start : start + _BLOCK_CHARACTERS + 2]).astype(
                np.int64
            )
            codes = (
                rows[:-2] << _CODE_POINT_BITS | rows[1:-1]
            ) << _CODE_POINT_BITS | rows[2:]
            total += self._bundled(
                *np.unique(codes[rows[1:-1] > 0], return_counts=True)
            )
        return total.astype(np.int64)

    def _bundled(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        mask = (1 << _CODE_POINT_BITS) - 1
        letters = [
            trigrams >> position * _CODE_POINT_BITS & mask for position in range(3)
        ]
        weights = counts.astype(np.float32)
        negative_counts = np.zeros(self._dimensions, np.float32)
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
            last, middle, first = (
                self._rotations[n][letters[n][batch]] for n in range(3)
            )
            bits = np.unpackbits(first ^ middle ^ last, axis=1)
            negative_counts += weights[batch] @ bits.astype(np.float32)
        return counts.sum() - 2 * negative_counts

    def _rows_of(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        rows = self._rows[code_points]
        if rows.min() >= 0:
            return rows
        tables = [self._rotations]
        for code_point in np.unique(code_points[rows < 0]):
            letter = chr(code_point).lower() if chr(code_point).isalpha() else " "
            if letter not in self._letters:
                self._letters[letter] = len(self._letters)
                tables.append(self._rotated(letter))
            self._rows[code_point] = self._letters[letter]
        self._rotations = np.concatenate(tables, axis=1)
        return self._rows[code_points]

    def _rotated(self, letter: str) -> np.ndarray:
        """Return a letter's vector rotated by 0, 1 and 2 bytes. Deterministic across tasks."""
        bits = hashlib.shake_256(letter.encode()).digest(self._dimensions // 8)
        return np.array(
            [[np.roll(np.frombuffer(bits, np.uint8), shift)] for shift in range(3)]
        )
