"""Passages that repeat across documents, by a sparse suffix array.

Sorting every suffix of a corpus would move far more than the corpus.  A
suffix is kept only where the text itself says so: each window of
``MIN_WORDS`` words keeps the place of its lowest seed, the run of
``SEED_WORDS`` words in it that hashes lowest.  Equal windows keep equal
places, so a shared passage has suffixes in every document that holds it.

Suffixes whose seeds stand in one document only are left out, those with equal
surroundings become one row, and the rest are sorted.  In that order a
neighbour tells how far to the right a suffix agrees with any other.  That
leaves few windows to extend to the left; these are compared by hash, with all
that share them and not with neighbours alone, since a text that shares more
on one side may stand between two that share a passage.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import join_counted, stored

MIN_WORDS = 50
SEED_WORDS = 25
WINDOW = MIN_WORDS - SEED_WORDS + 1  # seeds in a window of words
_ROWS = 50_000  # suffixes sent on at once, so that a long text needs little memory
_MULTIPLIERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                       0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD)]
_SUFFIXES = pa.schema([("doc_id", pa.int64()), ("at", pa.int64()), ("seed", pa.int64()), ("after", pa.binary()),
                       ("lead", pa.int32()), ("windows", pa.list_(pa.int64()))])


def _spread(x: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over every run of ``length`` entries, by doubling."""
    size, step = 1, 0
    while size < length:
        shift = min(size, length - size)
        x = combine(x[:len(x) - shift], x[shift:], step)
        size, step = size + shift, step + 1
    return x


def _mix(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    h = (a ^ (a >> np.uint64(29))) * _MULTIPLIERS[step] + b
    return h ^ (h >> np.uint64(32))


def word_hashes(text: bytes, known: dict[bytes, int]) -> np.ndarray:
    """Hash of every word; ``known`` remembers words a task has met."""
    words = text.split()
    if len(known) > 500_000:
        known.clear()
    for w in set(words).difference(known):
        known[w] = xxhash.xxh64_intdigest(w)
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def lowest_seeds(words: np.ndarray) -> np.ndarray:
    """The distinct lowest seeds of the windows of a document."""
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.uint64)
    return np.unique(_spread(_spread(words, SEED_WORDS, _mix), WINDOW, lambda a, b, _: np.minimum(a, b)))


def kept_suffixes(words: np.ndarray, shared: np.ndarray) -> Iterator[list[pa.Array]]:
    """Suffixes of a document that start with a seed in ``shared``.

    Each has its place, its seed, a byte for each word after the seed, how
    far before its place the first window that kept it starts, and the hashes
    of all windows that kept it.  These windows start side by side.
    """
    seeds = _spread(words, SEED_WORDS, _mix)
    place = _spread(np.arange(len(seeds)), WINDOW, lambda a, b, _: np.where(seeds[b] < seeds[a], b, a))
    window = _mix(seeds[:len(place)], seeds[SEED_WORDS:], -1).view(np.int64)
    start = np.flatnonzero(np.diff(place, prepend=-1))
    size = np.diff(start, append=len(place))
    wanted = np.isin(seeds[place[start]].view(np.int64), shared)
    start, size = start[wanted], size[wanted]
    for k in range(0, len(start), _ROWS):
        first, n = start[k:k + _ROWS], size[k:k + _ROWS]
        at = place[first]
        follow = at[:, None] + np.arange(SEED_WORDS, MIN_WORDS)
        inside = follow < (first + n + MIN_WORDS - 1)[:, None]
        after = np.where(inside, words[np.minimum(follow, len(words) - 1)] & np.uint64(255), 0).astype(np.uint8)
        ends = np.cumsum(n)
        hashes = window[np.arange(ends[-1]) + np.repeat(first - ends + n, n)]
        yield [pa.array(at), pa.array(seeds[at].view(np.int64)),
               pa.array([row.tobytes() for row in after], pa.binary()), pa.array((at - first).astype(np.int32)),
               pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(hashes))]


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of sorted suffixes that another suffix may hold as well.

    The longest agreement of a suffix with any other is that with one of its
    neighbours.  Words after the seed are compared by a byte each, so an
    agreement may seem longer than it is but never shorter.  The first and
    last suffix of a batch keep all their windows, as do those that several
    documents hold.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        seed, a, b, lead = (batch.column(c).to_numpy() for c in ("seed", "a", "b", "lead"))
        after = np.frombuffer(b"".join(batch.column("after").to_pylist()), np.uint8).reshape(n, -1)
        differs = np.column_stack([after[1:] != after[:-1], np.ones(n - 1, bool)])
        agree = np.full(n + 1, MIN_WORDS)
        agree[1:n] = np.where(seed[1:] == seed[:-1], SEED_WORDS + differs.argmax(axis=1), 0)
        right = np.maximum(agree[:-1], agree[1:])
        lists = batch.column("windows")
        count = lists.value_lengths().to_numpy()
        # A window that starts k words before the suffix needs the rest on its right.
        keep = np.where(a != b, count, np.clip(lead - MIN_WORDS + right + 1, 0, count))
        row = np.repeat(np.arange(n), keep)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(keep) - keep, keep)
        hashes = lists.flatten().to_numpy()[(np.cumsum(count) - count)[row] + nth]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes), pa.array(batch.column("surroundings").to_numpy()[row]), pa.array(lead[row] - nth),
             pa.array(a[row]), pa.array(b[row]), pa.array(batch.column("n").to_numpy()[row])],
            ["window", "surroundings", "before", "a", "b", "n"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least 50 words that another document holds as well.

    Returns ``doc_id``, ``first_word`` (from 0), ``n_words`` and
    ``partner_id``, a document that shares part of the passage: the smallest
    id of those that hold a window of it or, in that document itself, the
    largest.  Words are split at
    ASCII white space and compared as they are; overlapping matches of a
    document are joined into one passage.  Shorter, empty and null texts and
    rows without an id have none; rows repeating an id count as one document.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                                                        F.col(text).cast("binary").alias("text"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            found = [lowest_seeds(word_hashes(v.as_py() or b"", known)) for v in batch.column(1)]
            sizes = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), sizes)),
                 pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))],
                ["doc_id", "seed"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        held, size = [], 0
        for batch in batches:
            for doc, body, shared in zip(*(batch.column(k) for k in range(3))):
                for part in kept_suffixes(word_hashes(body.as_py(), known), np.asarray(shared.values)):
                    ids = pa.array(np.full(len(part[0]), doc.as_py()))
                    held.append(pa.RecordBatch.from_arrays([ids, *part], schema=_SUFFIXES))
                    size += len(ids)
                    if size >= _ROWS:
                        yield pa.concat_batches(held)
                        held, size = [], 0
        if held:
            yield pa.concat_batches(held)

    kept = stored(rows.mapInArrow(seeds, "doc_id bigint, seed bigint"), "seeds")
    shared = (kept.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
              .where("a <> b").select("seed", "n"))
    # One row a document with the seeds it shares; a document has few thousand.
    wanted = join_counted(kept, stored(shared, "shared_seeds"), "seed").groupBy("doc_id").agg(
        F.collect_set("seed").alias("seeds"))
    places = stored(
        rows.where("text IS NOT NULL").join(wanted, "doc_id").select("doc_id", "text", "seeds")
        .mapInArrow(suffixes, "doc_id bigint, at bigint, seed bigint, after binary, lead int, windows array<bigint>")
        .withColumn("surroundings", F.xxhash64("windows")), "suffixes")
    array = (places.groupBy("seed", "after", "surroundings", "lead", "windows")
             .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
             .repartitionByRange("seed", "after", "surroundings")
             .sortWithinPartitions("seed", "after", "surroundings"))
    windows = stored(array.mapInArrow(
        compare_neighbours, "window bigint, surroundings bigint, before bigint, a bigint, b bigint, n bigint"), "windows")
    held = (windows.groupBy("window").agg(F.min("a").alias("a"), F.max("b").alias("b"), F.count("*").alias("n"))
            .where("a <> b"))
    found = (join_counted(windows.select("window", "surroundings", "before", F.col("n").alias("copies")),
                          stored(held, "held_windows"), "window")
             .groupBy("surroundings")
             .agg(F.max("before").alias("most"), F.min("before").alias("least"), F.min("a").alias("a"),
                  F.min("b").alias("b"), F.max("copies").alias("n")))
    spans = join_counted(places.select("doc_id", "at", "surroundings"), stored(found, "matches"), "surroundings").select(
        "doc_id", (F.col("at") - F.col("most")).alias("first"), (F.col("at") - F.col("least") + MIN_WORDS).alias("end"),
        F.expr("if(doc_id = a, b, a)").alias("partner"))
    order = Window.partitionBy("doc_id").orderBy("first", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("fresh", F.coalesce(F.col("first") > reached, F.lit(True)))
            .withColumn("passage", F.sum(F.col("fresh").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("first").alias("first_word"), F.max("end").alias("end"), F.min("partner").alias("partner_id"))
            .select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "partner_id"))
