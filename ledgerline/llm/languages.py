"""Language of whole texts by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row become
one vector: the first letter's vector rotated twice, times the second's rotated
once, times the third's.  A text is the sum of its three-letter vectors, and so
is a language, over all its texts.  Unrelated vectors of this many dimensions
are almost at right angles, so the cosine between a text and a language says
how alike their letter sequences are.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
LETTERS = 4093  # letter vectors; letters whose code points differ by a multiple share one
UNKNOWN = "und"
_GRAMS_AT_A_TIME = 4096
_LETTERS_AT_A_TIME = 1_000_000


@lru_cache(maxsize=1)
def letter_numbers() -> np.ndarray:
    """By code point: 0 for anything but a letter, else the number of its vector."""
    numbers = np.zeros(sys.maxunicode + 1, dtype=np.uint16)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            numbers[point] = 1 + ord(letter.lower()[0]) % LETTERS
    return numbers


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of a letter as the first, second and third of three."""
    last = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (LETTERS + 1, DIMENSIONS))
    return np.roll(last, 2, axis=1), np.roll(last, 1, axis=1), last


def grams(text: str) -> np.ndarray:
    """Number of every three letters in a row; what stands between words counts as one letter."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le"), dtype=np.uint32)
    letters = letter_numbers()[points].astype(np.int64)
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    return (letters[:-2] * (LETTERS + 1) + letters[1:-1]) * (LETTERS + 1) + letters[2:]


def bundle(found: np.ndarray) -> np.ndarray:
    """Sum of the vectors of all three-letter sequences in ``found``."""
    total = np.zeros(DIMENSIONS)
    first, second, third = letter_vectors()
    kinds, counts = np.unique(found, return_counts=True)
    for at in range(0, len(kinds), _GRAMS_AT_A_TIME):
        rest, c = np.divmod(kinds[at:at + _GRAMS_AT_A_TIME], LETTERS + 1)
        a, b = np.divmod(rest, LETTERS + 1)
        bound = first[a]
        bound *= second[b]
        bound *= third[c]
        total += counts[at:at + _GRAMS_AT_A_TIME].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Names of the languages of ``docs`` and their profiles, of length 1.

    All rows with a text and a language count.  Each task sums its own texts;
    the driver gets one profile a language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0

        def settle() -> None:
            for name, parts in waiting.items():
                sums[name] = sums.get(name, 0) + bundle(np.concatenate(parts))
            waiting.clear()

        for batch in batches:
            for body, name in zip(batch.column(0), batch.column(1)):
                found = grams(body.as_py())
                waiting.setdefault(name.as_py(), []).append(found)
                size += len(found)
                if size > _LETTERS_AT_A_TIME:
                    settle()
                    size = 0
        settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
            ["lang", "profile"])

    rows = (docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
            .select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(run, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile").alias("d", "x")).groupBy("lang", "d").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("d", "x"))).alias("profile")).orderBy("lang").collect())
    profiles = np.array([[p.x for p in r.profile] for r in rows]).reshape(len(rows), DIMENSIONS)
    return [r.lang for r in rows], profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def predict(docs: DataFrame, names: list[str], profiles: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``.

    ``score`` is the cosine with the nearest profile, 0 where it is negative.
    Null texts, texts without a letter and all texts where no language was
    learned are ``und`` with score 0.  Equal cosines give the first name.
    """
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast((names, profiles))

    def judge(body: str | None) -> tuple[str, float]:
        found = grams(body or "")
        if not len(found) or not names:
            return UNKNOWN, 0.0
        vector = bundle(found)
        cosines = shared.value[1] @ vector / max(np.linalg.norm(vector), 1e-9)
        best = int(cosines.argmax())
        return shared.value[0][best], float(min(1.0, max(0.0, cosines[best])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(body.as_py()) for body in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([j[0] for j in judged], pa.string()), pa.array([j[1] for j in judged], pa.float64())],
                [*others, "lang_pred", "score"])

    rows = docs.select(F.col(text).cast("string").alias("_text"), *(F.col(f"`{c}`") for c in others))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)
