"""SimHash near-duplicate groups, searched with BK-trees.

Two fingerprints that differ in at most three of 64 bits agree in at least
one of four 16-bit blocks.  Distinct fingerprints are therefore dealt into
shards by (block, value); every shard's BK-tree keys children by their
Hamming distance to the parent, and a search follows only the edges within
the radius.  The trees have no size bound, so a shard's tree is built in the
task that holds the shard's fingerprints and is not sent to every task.
"""

from __future__ import annotations

from itertools import repeat
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.shared import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_FLUSH = 400_000  # hashes held in a task at a time
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: list[int], sizes: list[int]) -> np.ndarray:
    """One fingerprint for each run of ``sizes`` hashes: bits set in over half."""
    h = np.array(hashes, dtype=np.uint64)
    sizes = np.array(sizes)
    ends = np.cumsum(sizes)
    # Byte-wide counters hold up to 255 hashes, so longer runs are cut.
    pieces = -(-sizes // 255)
    run = np.repeat(np.arange(len(sizes)), pieces)
    first = np.cumsum(pieces) - pieces
    cuts = (ends - sizes)[run] + 255 * (np.arange(len(run)) - first[run])
    out = np.zeros(len(sizes), dtype=np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((h >> np.uint64(shift)) & _LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            out |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the signed 64-bit SimHash of the whole text.

    ASCII letters are lower-cased and words split at ASCII white space.  A
    text with fewer words than a shingle hashes as one; one without words, or
    null, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, join = xxhash.xxh64_intdigest, b" ".join
        for batch in batches:
            out = np.zeros(batch.num_rows, dtype=np.uint64)
            hashes: list[int] = []
            sizes: list[int] = []
            rows: list[int] = []
            for row, value in enumerate(batch.column(1)):
                words = (value.as_py() or b"").lower().split()
                if words:
                    spans = (zip(*(words[k:] for k in range(shingle_words)))
                             if len(words) >= shingle_words else [words])
                    before = len(hashes)
                    hashes.extend(map(digest, map(join, spans), repeat(SEED)))
                    sizes.append(len(hashes) - before)
                    rows.append(row)
                if len(hashes) > _FLUSH or (hashes and row == batch.num_rows - 1):
                    out[rows] = _majority(hashes, sizes)
                    hashes, sizes, rows = [], [], []
            if hashes:
                out[rows] = _majority(hashes, sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, fp bigint").withColumnRenamed("id", id_col)


class BKTree:
    """A BK-tree over distinct fingerprints, laid out in preorder.

    ``end[i]`` is the end of node i's subtree and ``edge[i]`` its distance to
    its parent.  Building it compares every node with its ancestors; pairs
    within the radius found on the way already join ``group``.
    """

    def __init__(self, values: np.ndarray, radius: int):
        n = len(values)
        self.radius, self.order = radius, np.arange(n)
        self.end, self.edge = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        self.links: list[tuple[int, int]] = []
        self.group = np.arange(n)
        work = [(0, self.order, 0)]
        place = self.order.copy()
        while work:
            at, members, edge = work.pop()
            place[at], self.end[at], self.edge[at] = members[0], at + len(members), edge
            rest = members[1:]
            if not len(rest):
                continue
            far = np.bitwise_count(values[rest] ^ values[members[0]])
            for k in rest[far <= radius]:
                self._join(int(members[0]), int(k))
            at += 1
            for d in np.unique(far):
                child = rest[far == d]
                work.append((at, child, int(d)))
                at += len(child)
        self.order, self.values = place, values[place]

    def _root(self, a: int) -> int:
        group = self.group
        while group[a] != a:
            group[a] = group[group[a]]
            a = group[a]
        return a

    def _join(self, a: int, b: int) -> None:
        ra, rb = self._root(a), self._root(b)
        if ra != rb:
            self.group[max(ra, rb)] = min(ra, rb)
            self.links.append((a, b))

    def link_all(self) -> list[tuple[int, int]]:
        """Pairs within the radius that connect all that are connected.

        All members search the tree together.  A member skips a subtree whose
        nodes are all in its own group already, so a dense cloud of near
        copies costs little more than its size.
        """
        n = len(self.order)
        group = np.array([self._root(k) for k in range(n)])[self.order]
        if (group == group[0]).all():
            return self.links
        changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
        work = [(0, np.arange(n))]
        while work:
            at, seekers = work.pop()
            end = self.end[at]
            if changes[end - 1] == changes[at]:
                seekers = seekers[group[seekers] != group[at]]
            if not len(seekers):
                continue
            far = np.bitwise_count(self.values[seekers] ^ self.values[at]).astype(np.int64)
            near = seekers[(far <= self.radius) & (group[seekers] != group[at])]
            for k in near[np.unique(group[near], return_index=True)[1]]:
                self._join(int(self.order[at]), int(self.order[k]))
            child = at + 1
            while child < end:
                follow = seekers[np.abs(far - self.edge[child]) <= self.radius]
                if len(follow):
                    work.append((child, follow))
                child = self.end[child]
        return self.links


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between the ids of fingerprints at most ``max_bits`` apart.

    ``classes`` has one row a distinct fingerprint: ``fp`` and ``first_id``.
    Returns ``a`` and ``b``: within every shard enough links to connect what
    is connected, never all pairs of a group.
    """
    blocks = max_bits + 1
    edges = [k * 64 // blocks for k in range(blocks + 1)]  # some blocks are a bit wider
    kind = classes.schema["first_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        key = table["key"].to_numpy()
        values = table["fp"].to_numpy().view(np.uint64)
        ids = table["first_id"].combine_chunks()
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        ends = np.append(starts[1:], len(key))
        a: list[int] = []
        b: list[int] = []
        for s, e in zip(starts.tolist(), ends.tolist()):
            if e - s == 2:
                pairs = [(0, 1)] if int(values[s] ^ values[s + 1]).bit_count() <= max_bits else []
            elif e - s > 2:
                pairs = BKTree(values[s:e], max_bits).link_all()
            else:
                continue
            a.extend(s + x for x, _ in pairs)
            b.extend(s + y for _, y in pairs)
        take = lambda k: ids.take(pa.array(k, type=pa.int64()))
        yield pa.RecordBatch.from_arrays([x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x
                                          for x in (take(a), take(b))], ["a", "b"])

    keys = [f"struct({k} AS block, {f'shiftrightunsigned(shiftleft(fp, {a}), {64 - b + a})' if b > a else '0L'} AS v)"
            for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    return (classes.selectExpr("fp", "first_id", f"explode(array({', '.join(keys)})) AS k")
            .selectExpr("xxhash64(k.block, k.v) AS key", "fp", "first_id")
            .repartition("key").sortWithinPartitions("key", "fp").mapInArrow(run, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row with its ``fingerprint`` and ``component_id``.

    Fingerprints at most ``max_bits`` bits apart are linked, and
    ``component_id`` is the smallest id reachable through links, the row's own
    included.  Equal fingerprints, 0 among them, are linked too.  A row with a
    null id belongs to its group but never names it; the component is null
    where no member has an id.
    """
    prints = stored(fingerprints(docs, id_col, text, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("n")),
                     "fingerprint-classes")
    linked = components(near_links(classes.where("first_id IS NOT NULL").select("fp", "first_id"), max_bits))
    # Only groups of several rows need a look-up.
    named = (classes.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
             .where("n > 1 OR component IS NOT NULL")
             .select("fp", F.coalesce("component", "first_id").alias("component")))
    return (prints.join(named, "fp", "left")
            .select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.coalesce("component", id_col).alias("component_id")))


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged.

    The one with the smallest id stays; of repeated rows with that id, one.
    Rows without an id stay as they are.
    """
    groups = stored(near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits), "near-duplicates")
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
