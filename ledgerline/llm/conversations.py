"""Cheapest repair of conversations by weighted interval parsing.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn.  A turn may be kept, given another role or deleted,
and an empty turn may be inserted anywhere, each at a cost.  Spans of turns are
parsed bottom-up: a cell holds, for every pair of first and last role that the
span can be made to have, the cheapest edits, and two neighbouring spans
combine where the last role of one may precede the first of the other.  Any
part of a legal row of roles is legal too, so every split of a span finds the
same minimum; each span is split once, in the middle, and work grows with the
number of turns.

Long conversations are parsed in pieces of ``PIECE`` turns in different tasks;
only the pieces' cells meet.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored

PIECE_BITS = 12
PIECE = 1 << PIECE_BITS
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of a turn that stays without its last full stop

# Neighbouring role initials of a well-formed conversation.
LINKS = ("su", "ua", "au")
# First and last initial of what a span can become; "" is no turn at all.
SPANS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
WHOLE = ("", "sa", "ua")
# The grammar: what two neighbouring spans make together.
RULES = {a: [(b, a[:1] + b[1:] if a and b else a + b) for b in SPANS if not a or not b or a[1] + b[0] in LINKS]
         for a in SPANS}

# Cheapest edits, as (cost, initials of the edits), by what the span becomes.
Cell = dict[str, tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Of two edits at equal cost the one whose initials sort first wins.  That
    can be settled span by span: edits of equal cost for the same turns never
    begin one another, since a longer one would hold further insertions.
    """
    out: Cell = {}
    for a, (cost, edits) in left.items():
        for b, both in RULES[a]:
            if b in right:
                more, rest = right[b]
                known = out.get(both)
                if known is None or cost + more <= known[0]:
                    found = (cost + more, edits + rest)
                    if known is None or found < known:
                        out[both] = found
    return out


# What insertions alone can make.
INSERTED: Cell = {"": (0, ""), **{s: (COSTS[INSERT], INSERT) for s in ("uu", "aa")},
                  **{s: (2 * COSTS[INSERT], 2 * INSERT) for s in ("ua", "au")}}


@lru_cache(maxsize=1000)
def turn_cell(initial: str, deleted: bool, truncated: bool) -> Cell:
    """The cell of one turn with any insertions before and after it."""
    own: Cell = {"": (COSTS[DELETE], DELETE)}
    if not deleted:
        own |= {s: (COSTS[REROLE] + TRUNCATED_COST * truncated, REROLE) for s in ("uu", "aa")}
        if initial in ("s", "u", "a"):
            own[2 * initial] = (COSTS[KEEP] + TRUNCATED_COST * truncated, KEEP)
    return combine(combine(INSERTED, own), INSERTED)


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole row of spans, combined by rising length."""
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0] if cells else {"": (0, "")}


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``at``, their order within a conversation.

    They are ordered by turn, nulls first, then by role and text.  ``at`` comes
    from the place in a sorted range of rows, so a conversation of any length
    and any number of equal rows spread over many tasks.
    """
    keys = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.xxhash64("text"), "copy"]
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("copy", F.monotonically_increasing_id()))
    # Sampling for the ranges and the sort must see the same rows.
    rows = stored(rows, "turns")
    return stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
                  .withColumn("at", F.monotonically_increasing_id()), "turns-in-order")


def find_faults(turns: DataFrame) -> DataFrame:
    """Numbered turns without their text, with the first ``fault`` of each.

    ``blank`` has nothing but ASCII white space, ``duplicate`` equals an earlier
    turn in role and text, ``truncated`` does not end in a full stop, question
    or exclamation mark.
    """
    body = F.expr(r"rtrim(' \t\n\u000B\f\r', text)")
    slim = turns.select("conv_id", "turn", "at", "role", F.md5("text").alias("text_md5"), (body == "").alias("blank"),
                        (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("open"))
    first = (slim.groupBy("conv_id", "role", "text_md5").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    return (slim.join(first, ["conv_id", "role", "text_md5"], "left")
            .select("conv_id", "turn", "at", F.left("role", F.lit(1)).alias("initial"),
                    F.expr("CASE WHEN blank THEN 'blank' WHEN at > first THEN 'duplicate' WHEN open THEN 'truncated' END")
                    .alias("fault")))


def _runs(batches: Iterator[pa.RecordBatch], keys: int):
    """Rows of sorted batches, grouped by their first ``keys`` columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[:keys])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000, characters: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded length; the last column is text."""
    waiting: list[tuple] = []
    held = 0
    for row in rows:
        waiting.append(row)
        held += len(row[-1] or "")
        if len(waiting) >= size or held >= characters:
            yield _table(waiting, schema)
            waiting, held = [], 0
    if waiting:
        yield _table(waiting, schema)


def parse_pieces(faults: DataFrame) -> DataFrame:
    """Cells of every piece: ``costs`` and ``edits`` in the order of ``SPANS``."""
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                        ("illegal", pa.int64()), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for (conv, piece), rows in _runs(batches, 2):
            cells, initials = [], []
            for _, _, _, initial, fault in rows:
                initials.append(initial)
                cells.append(turn_cell(initial, fault in ("blank", "duplicate"), fault == "truncated"))
            cell = parse(cells)
            waiting.append((conv, piece, initials[0], initials[-1], sum(a + b not in LINKS for a, b in zip(initials, initials[1:])),
                            [cell[s][0] if s in cell else None for s in SPANS],
                            [cell[s][1] if s in cell else None for s in SPANS]))
            if len(waiting) >= 500:
                yield _table(waiting, schema)
                waiting = []
        if waiting:
            yield _table(waiting, schema)

    rows = faults.select("conv_id", F.shiftright("at", PIECE_BITS).alias("piece"), "at", "initial", "fault")
    return (rows.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "at")
            .mapInArrow(run, "conv_id bigint, piece bigint, first string, last string, illegal bigint,"
                             " costs array<bigint>, edits array<string>"))


def choose_edits(pieces: DataFrame) -> DataFrame:
    """The cheapest edits of whole conversations, one row a piece.

    ``cost`` and ``illegal`` belong to the conversation and stand in its first
    piece, 0 in the others.  ``edits`` are the piece's own, and ``users_turn``
    says whose turn it is where the piece begins.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("cost", pa.int64()), ("illegal", pa.int64()),
                        ("users_turn", pa.bool_()), ("edits", pa.string())])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv,), rows in _runs(batches, 1):
            rows = list(rows)
            cells = [{s: (c, e) for s, c, e in zip(SPANS, row[5], row[6]) if c is not None} for row in rows]
            whole = parse(cells)
            kind = min((s for s in WHOLE if s in whole), key=lambda s: whole[s])
            cost, edits = whole[kind]
            illegal = sum(row[4] for row in rows) + sum(a[3] + b[2] not in LINKS for a, b in zip(rows, rows[1:]))
            at, given = 0, -1 if kind == "sa" else 0
            for k, row in enumerate(rows):
                # A piece has an edit for each of its turns; insertions go with the turn before them.
                end = at
                left = sum(e != INSERT for e in next(e for e in row[6] if e is not None))
                while end < len(edits) and (left or edits[end] == INSERT):
                    left -= edits[end] != INSERT
                    end += 1
                part = edits[at:end]
                yield conv, row[1], 0 if k else cost, 0 if k else illegal, given % 2 == 0, part
                given += len(part) - part.count(DELETE)
                at = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(decide(batches), schema)

    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(run, "conv_id bigint, piece bigint, cost bigint, illegal bigint, users_turn boolean, edits string"))


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``piece``, ``place`` (their order), ``role``, ``text``.

    A piece's edits travel as the first row of its turns.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("place", pa.int64()), ("role", pa.string()),
                        ("text", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv, piece), rows in _runs(batches, 2):
            _, _, _, users_turn, edits, _, _ = next(rows)
            at = place = 0
            while at < len(edits):
                edit = edits[at]
                role, text = ("", "") if edit == INSERT else next(rows)[5:]
                at += 1
                if edit == DELETE:
                    continue
                if edit != KEEP:
                    role = "user" if users_turn else "assistant"
                users_turn = role[:1] != "u"
                yield conv, piece, place, role, text
                place += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(repaired(batches), schema)

    none = F.lit(None)
    rows = turns.select("conv_id", F.shiftright("at", PIECE_BITS).alias("piece"), "at", none.cast("boolean").alias("users_turn"),
                        none.cast("string").alias("edits"), "role", "text")
    heads = edits.select("conv_id", "piece", none.cast("long").alias("at"), "users_turn", "edits",
                         none.cast("string").alias("role"), none.cast("string").alias("text"))
    return (rows.unionByName(heads).repartition("conv_id", "piece")
            .sortWithinPartitions("conv_id", "piece", F.asc_nulls_first("at"))
            .mapInArrow(run, "conv_id bigint, piece bigint, place bigint, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation as ``role:text`` lines.

    A digest reads its conversation from first to last, so one task does; it
    holds one batch of turns at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

        def digests() -> Iterator[tuple]:
            for (conv,), rows in _runs(batches, 1):
                digest, between = hashlib.sha256(), ""
                for _, _, _, role, text in rows:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv, digest.hexdigest()

        yield from _batches(digests(), schema)

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
            .mapInArrow(run, "conv_id bigint, repaired_sha256 string"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns the repaired turns (see ``apply_edits``) and a report with one row
    a conversation: ``gaps`` in its turn numbers, the ``blank``, ``duplicate``
    and ``truncated`` turns, ``illegal`` neighbours, the ``cost`` of the repair
    and ``audit``, the initials of its edits in order.

    A null role or text counts as empty, null turn numbers come first and leave
    no gap, rows without a ``conv_id`` are left out, and other columns are not
    read.
    """
    numbered = number_turns(turns.where(F.col("conv_id").isNotNull())
                            .withColumn("conv_id", F.col("conv_id").cast("long")))
    faults = stored(find_faults(numbered), "turn-faults")
    edits = stored(choose_edits(parse_pieces(faults)), "turn-edits")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
    audits = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.expr("array_join(transform(array_sort(collect_list(struct(piece, edits))), p -> p.edits), '')").alias("audit"))
    return apply_edits(numbered, edits), counts.join(audits, "conv_id")


def report(conv_ids: DataFrame, turns: DataFrame) -> DataFrame:
    """The repair report of ``turns`` with the digest of every repaired conversation.

    One row for each id in ``conv_ids``.  A conversation without turns has
    zeros, an empty audit and the digest of nothing, which one whose turns are
    all deleted has too.
    """
    repaired, faults = repair(turns)
    return (conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
            .join(faults, "conv_id", "left").join(conversation_digests(repaired), "conv_id", "left")
            .na.fill(0).na.fill({"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}))
