"""SentencePiece ids of whole texts, and texts from ids.

Words repeat, and words begin alike.  Each task sorts its distinct marked
words, walks them as a trie depth-first and keeps one forward state for every
prefix on the path, so a shared beginning is scored once.  The state of a
prefix is the last piece of its best segmentation.  The model is a merge
model, whose scores rank merges instead of adding up to a likelihood.  Its
best segmentation is the one no merge would change, and that can be judged
from neighbouring pieces alone: a piece may follow another if the model,
given just their characters, returns the two.  Each such pair is asked once.
Ids are those of the model's own library for the whole text.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import chain
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space; it begins every word
# Places where no piece of a vocabulary crosses: before a mark, around a line
# feed, and (checked for each model) between a letter and a full stop or comma.
_WORD = re.compile(rf"{MARK}*[^\W\d_]+(?=[.,\n{MARK}]|\Z)|\n|{MARK}*[^{MARK}\n]+|{MARK}+")
_PLAIN_WORD = re.compile(rf"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
_CROSSING = re.compile(r"[^\W\d_][.,]")
_TEXT_AT_A_TIME = 2_000_000  # bytes of text whose words are held at once
# Distinct words whose ids a task remembers, about 100 MB, and pairs of pieces
# that a worker does, about 25 MB.
_WORDS_KEPT = 400_000
_PAIRS_KEPT = 250_000


class PieceModel:
    """Vocabulary, byte pieces and segmented words of a serialized model."""

    def __init__(self, model: bytes):
        self.lib = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        self.pieces = pieces = [lib.id_to_piece(i) for i in range(size)]
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.byte_ids = [0] * 256
        self.as_bytes: list[bytes] = []
        self.ids: dict[str, int] = {}
        for i, piece in enumerate(pieces):
            if lib.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.as_bytes.append(bytes([int(piece[3:5], 16)]))
            elif lib.is_control(i) or lib.is_unknown(i):
                self.as_bytes.append(b"")
            else:
                self.ids[piece] = i
                self.as_bytes.append(piece.encode())
        self.spelling = pa.array(self.as_bytes, type=pa.binary())
        # Lengths of the pieces that end in the same three characters.
        tails: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                tails.setdefault(piece[-3:], set()).add(len(piece))
        self.sizes = {tail: (*sorted(sizes, reverse=True), 2, 1) for tail, sizes in tails.items()}
        self.split = (_PLAIN_WORD if any(map(_CROSSING.search, self.ids)) else _WORD).findall
        # Keyed by last * vocabulary size + id.  ``last`` is the id of a piece,
        # -1 before the first, or beyond all ids for a character without one.
        self.follows: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def may_follow(self, last: int, piece: int) -> bool:
        """Whether the model's merges leave the two neighbours as they are."""
        if len(self.follows) > _PAIRS_KEPT:
            self.follows.clear()
        size = len(self.pieces)
        before = "" if last < 0 else self.pieces[last] if last < size else chr(last - size)
        # No piece holds a line feed, so nothing merges with what precedes.
        alone = self.lib.encode("\n" + before + self.pieces[piece])[2:]
        fits = alone[-1:] == [piece] and alone[:-1] == self.spelled(before)
        self.follows[last * size + piece] = fits
        return fits

    def spelled(self, piece: str) -> list[int]:
        """Ids of one piece, or of a character outside the vocabulary."""
        if piece in self.ids or not piece:
            return [self.ids[piece]] if piece else []
        return [self.byte_ids[b] for b in piece.encode()]

    def learn(self, words: Iterable[str]) -> None:
        """Segment distinct words in sorted order, sharing their prefixes."""
        find, follows, sizes, packed = self.ids.get, self.follows, self.sizes, self.packed
        n_pieces = len(self.pieces)
        last = [-1]
        path = [b""]
        before = ""
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[end - 3:end], (2, 1)) if end > 2 else (2, 1)[2 - end:]:
                    start = end - size
                    piece = find(word[start:end]) if start >= 0 else None
                    if piece is not None:
                        fits = follows.get(last[start] * n_pieces + piece)
                        if fits or fits is None and self.may_follow(last[start], piece):
                            path.append(path[start] + packed[piece])
                            break
                else:
                    # A character outside the vocabulary is spelled in bytes.
                    path.append(path[end - 1] + b"".join([packed[i] for i in self.spelled(word[end - 1])]))
                    piece = n_pieces + ord(word[end - 1])
                last.append(piece)
            before = word
            self.words[word] = path[len(word)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text."""
        split = [self.split(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = set(chain.from_iterable(split)).difference(self.words)
        if len(self.words) + len(new) > _WORDS_KEPT:
            self.words.clear()
            new = set(chain.from_iterable(split))
        self.learn(new)
        find = self.words.__getitem__
        ids = [b"".join(map(find, words)) for words in split]
        ends = np.cumsum([0] + [len(x) // 4 for x in ids])
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    def decode(self, lists: pa.ListArray) -> list[str]:
        """Text of each list of ids: marks become spaces and the first one goes."""
        spelled = self.spelling.take(lists.flatten())
        if not len(spelled):
            return [""] * len(lists)
        _, offsets, data = spelled.buffers()
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        cuts = np.frombuffer(offsets, dtype=np.int32)[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        spelled_bytes = data.to_pybytes()
        texts = (spelled_bytes[a:b].decode("utf-8", "replace").replace(MARK, " ") for a, b in zip(cuts, cuts[1:]))
        return [t.removeprefix(" ") for t in texts]


@lru_cache(maxsize=1)
def worker_model(model: bytes) -> PieceModel:
    """The model of this Python worker, kept from task to task without its words."""
    return PieceModel(model)


def _model_bytes(docs: DataFrame, path: str):
    """The model file, read once and sent to all tasks; it is under 1 MB."""
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def _encoded(model: PieceModel, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Ids of documents and of their texts, a bounded size of text at a time."""
    try:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            at = 0
            while at < len(ends):
                before = ends[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(ends, before + _TEXT_AT_A_TIME)))
                part = batch.slice(at, end - at)
                yield part.column(0), model.encode([t or "" for t in part.column(1).to_pylist()])
                at = end
    finally:
        # Workers outlive their tasks and would hold the words while idle.
        model.words = {}


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; null and empty texts have none."""
    model_bytes = _model_bytes(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _encoded(worker_model(model_bytes.value), batches):
            yield pa.RecordBatch.from_arrays(list(part), ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode(rows: DataFrame, model_path: str, id_col: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they spell; null ids spell nothing."""
    model_bytes = _model_bytes(rows, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(model_bytes.value)
        for batch in batches:
            lists = batch.column(1)
            step = 500
            for at in range(0, batch.num_rows, step):
                part = lists.slice(at, step)
                texts = pa.array(model.decode(part), type=pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, step), part, texts],
                                                 ["id", "ids", "text"])

    kind = rows.schema[id_col].dataType.simpleString()
    return (rows.select(F.col(id_col).alias("id"), F.col(ids).alias("ids"))
            .mapInArrow(run, f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every document with the checksum of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``text_crc32``, the unsigned
    CRC-32 of the decoded text in UTF-8.  It equals the document's own unless
    the text holds the mark character, which decodes to a space.  Both ways run
    in one pass, so a task needs one Python worker and one model.
    """
    model_bytes = _model_bytes(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(model_bytes.value)
        for doc, ids in _encoded(model, batches):
            sums = [zlib.crc32(t.encode()) for t in model.decode(ids)]
            yield pa.RecordBatch.from_arrays([doc, ids.value_lengths().cast(pa.int64()), ids, pa.array(sums, pa.int64())],
                                             ["doc_id", "n_tokens", "ids", "text_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids array<int>, text_crc32 bigint")
