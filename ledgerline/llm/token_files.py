"""Token ids in compressed binary files.

Ids are written with canonical Huffman codes of limited length, built from
the counts of the whole corpus.  A document's ids form blocks of fixed length
whose bit offsets are stored, so blocks decode independently and side by
side through one look-up table.  Files are Parquet, which any store holds:
one row a document with its blocks, and the code lengths in a table beside.
"""

from __future__ import annotations

import re
from functools import lru_cache
from operator import attrgetter
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.shared import stored

BLOCK_IDS = 1024
MAX_BITS = 18
END_ID = 0
_TEXT_AT_A_TIME = 16_000_000  # bytes of text whose distinct words are held at once

# White space as the tokenizer's split pattern knows it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Places where the tokenizer always splits: around words, which take one
# space before them along, and between a letter and a full stop or comma.
_WORD = re.compile(rf" ?[^\W\d_]+(?=[.,{_SPACE}]|\Z)| ?[^{_SPACE}]+"
                   rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# The same places in texts without neighbouring white space, and where a full
# stop or comma only follows a letter or digit: before each of these, and behind
# a line feed.  Nearly all prose is like that, and then needs no pattern search.
_CUT = "\0"
_CUTS = {" ": _CUT + " ", "\n": f"{_CUT}\n{_CUT}", ".": _CUT + ".", ",": _CUT + ","}
_UNEVEN = r"[^\pL\pN][.,]|[\s\x0b\x{85}\pZ][\s\x0b\x{85}\pZ]|\x00|^[.,]"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


_LETTERS = _byte_letters()


def id_width(vocabulary: int) -> int:
    """Bytes that hold any id of a vocabulary of this size."""
    return 4 if vocabulary > 1 << 16 else 2


class WordEncoder:
    """Encodes whole texts, asking the tokenizer once for each distinct word."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.width = id_width(self.tokenizer.get_vocab_size())
        # Names of added tokens are found before a text is split into words.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, lists: Iterable[list[int]]) -> list[bytes]:
        """Each list of ids, ``width`` bytes an id."""
        flat: list[int] = []
        ends = [0]
        for ids in lists:
            flat.extend(ids)
            ends.append(len(flat) * self.width)
        data = np.array(flat, dtype=f"<u{self.width}").tobytes()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each of the distinct ``words``."""
        letters, other = [], []
        for w in words:
            (letters if (w[1:] if w[:1] == " " else w).isalpha() else other).append(w)
        # Runs of letters go straight to the model, spelled as it spells bytes.
        spelled = "\n".join(letters).encode().decode("latin-1").translate(_LETTERS).split(_LETTERS[10]) if letters else []
        number = attrgetter("id")
        ids = dict(zip(letters, self._ids([*map(number, self.model.tokenize(w))] for w in spelled)))
        ids.update(zip(other, self._ids(e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False))))
        return [ids[w] for w in words]

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Words of each text; one that names an added token stays whole."""
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        for name in self.added:
            uneven = pc.or_(uneven, pc.match_substring(texts, name))
        even = texts.filter(pc.invert(uneven))
        for mark, cut in _CUTS.items():
            even = pc.replace_substring(even, mark, cut)
        even = pc.split_pattern(even, _CUT)
        if len(even) == len(texts):
            return even
        rest = [[t] if any(name in t for name in self.added) else _WORD.findall(t) for t in texts.filter(uneven).to_pylist()]
        place = np.argsort(np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return pa.concat_arrays([even, pa.array(rest, pa.list_(pa.string()))]).take(pa.array(place))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.BinaryArray]:
        """Number of ids of each text with the end id, and the ids, ``width`` bytes each."""
        split = self.split(texts)
        words = split.flatten().dictionary_encode()
        known = pa.array(self.encode_words(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
        ends = np.frombuffer(known.buffers()[1], dtype=np.int32)[:len(known) + 1] if len(known) else np.zeros(1, np.int32)
        ids = np.frombuffer(known.buffers()[2] or b"", dtype=f"<u{self.width}")[:ends[-1] // self.width] if len(known) else []
        sizes = split.value_lengths().to_numpy()
        ends = ends[np.cumsum(sizes)] // self.width
        closed = np.insert(np.asarray(ids, dtype=f"<u{self.width}"), ends, END_ID)
        ends = ends + np.arange(1, len(ends) + 1)
        offsets = np.concatenate([[0], ends]).astype(np.int32) * self.width
        return np.diff(ends, prepend=0), pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(closed)])


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker: a new one for each task would not give
    back all memory of the last."""
    return WordEncoder(tokenizer)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (16- or 32-bit little-endian) of every text.

    Every document, null and empty ones too, ends with id 0.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        source = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(source)  # a vocabulary file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy())
            at = 0
            while at < len(texts):
                before = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, before + _TEXT_AT_A_TIME)))
                counts, ids = encoder.encode(texts.slice(at, end - at))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, end - at), pa.array(counts, pa.int64()), ids],
                                                 ["id", "n_tokens", "ids"])
                at = end
        # Workers outlive their tasks and would hold freed buffers while idle.
        pa.default_memory_pool().release_unused()

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens bigint, ids binary").withColumnRenamed("id", id_col))


def id_counts(encoded: DataFrame, width: int) -> DataFrame:
    """``token`` and ``count`` over all documents, summed in each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=f"<u{width}")
            part = np.bincount(ids, minlength=len(total))
            part[:len(total)] += total
            total = part
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64)), pa.array(total[seen])], ["token", "n"])

    return (encoded.select("ids").mapInArrow(run, "token bigint, n bigint")
            .groupBy("token").agg(F.sum("n").alias("count")))


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits, by package-merge."""
    n = len(counts)
    if n <= 2:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, levels = leaves, [np.ones(n, dtype=bool)]
    for _ in range(limit - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        levels.append(rank < n)
    lengths = np.zeros(n, dtype=np.int64)
    take = 2 * n - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of ``tokens`` with ``lengths``, and their decoding table."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((tokens, lengths))
        self.tokens, self.lengths = tokens[order], lengths[order]
        self.bits = int(self.lengths[-1]) if len(tokens) else 1
        room = np.int64(1) << (self.bits - self.lengths)
        starts = np.cumsum(room) - room
        size = int(tokens.max()) + 1 if len(tokens) else 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[self.tokens] = (starts >> (self.bits - self.lengths)).astype(np.uint64)
        self.length[self.tokens] = self.lengths
        self.room = room

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset at which each block begins."""
        size = self.length[ids]
        ends = np.cumsum(size)
        starts = ends - size
        # A code touches at most two 32-bit words.
        word, shift = starts >> 5, (64 - size - (starts & 31)).astype(np.uint64)
        value = self.code[ids] << shift
        words = np.zeros(int(ends[-1] >> 5) + 2, dtype=np.uint64)
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        merged = np.bitwise_or.reduceat(value, first)
        words[word[first]] |= merged >> np.uint64(32)
        words[word[first] + 1] |= merged & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), starts[::BLOCK_IDS]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(self.tokens, self.room), np.repeat(self.lengths, self.room)


def decode_blocks(words: np.ndarray, at: np.ndarray, sizes: np.ndarray, bits: int,
                  token: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Decode many blocks side by side, one id of every block at each step.

    ``at`` holds the blocks' first bits within ``words`` and ``sizes`` their
    ids.  Returns all ids, block after block.
    """
    order = np.argsort(-sizes, kind="stable")
    at, target = at[order].copy(), (np.cumsum(sizes) - sizes)[order]
    alive = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
    out = np.empty(int(sizes.sum()), dtype=np.uint32)
    for step, n in enumerate(alive.tolist()):
        place = at[:n]
        word = place >> 5
        window = (words[word] << np.uint64(32)) | words[word + 1]
        key = (window >> (64 - bits - (place & 31)).astype(np.uint64)) & np.uint64((1 << bits) - 1)
        out[target[:n] + step] = token[key]
        place += length[key]
    return out


def write_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode ``docs`` and write them below ``path`` in ascending doc_id order.

    ``path/codes`` has the code length of every id in use and ``path/ids`` one
    row a document.  Its ``part`` orders the files: all ids of one part are
    before those of the next.
    """
    encoded = stored(encode_texts(docs, tokenizer_path), "token-ids")
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        width = id_width(Tokenizer.from_str(f.read()).get_vocab_size())
    # One row for each vocabulary entry at most.
    counts = id_counts(encoded, width).orderBy("token").toPandas()
    tokens = counts["token"].to_numpy(np.int64)
    lengths = code_lengths(counts["count"].to_numpy(np.int64))
    spark.createDataFrame(pa.table({"token": tokens, "bits": lengths})).coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast((tokens, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*shared.value)
        for batch in batches:
            done = [book.encode(np.frombuffer(v.as_buffer(), dtype=f"<u{width}")) for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([d[0] for d in done], pa.binary()),
                 pa.array([d[1] for d in done], pa.list_(pa.int64()))], ["doc_id", "n_tokens", "data", "blocks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Dealt out before packing, since the ranges are found by running the plan a first time.
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, f"doc_id {kind}, n_tokens bigint, data binary, blocks array<bigint>")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/ids"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files with ``ids`` decoded (32-bit little-endian) and ``part``."""
    codes = spark.read.parquet(f"{path}/codes").orderBy("token").toPandas()
    shared = spark.sparkContext.broadcast((codes["token"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*shared.value)
        token, length = book.table()
        token = token.astype(np.uint32)
        for whole in batches:
            for cut in range(0, whole.num_rows, 4000):
                batch = whole.slice(cut, 4000)
                n = batch.column(1).to_numpy()
                data = [v.as_buffer() for v in batch.column(2)]
                words = np.frombuffer(b"".join(data), dtype=">u4").astype(np.uint64)
                bytes_before = np.cumsum([0] + [len(x) for x in data])
                blocks = [np.asarray(x, dtype=np.int64) for x in batch.column(3).to_pylist()]
                each = np.array([len(x) for x in blocks])
                at = np.concatenate(blocks) + np.repeat(bytes_before[:-1] * 8, each)
                sizes = np.full(len(at), BLOCK_IDS)
                sizes[np.cumsum(each) - 1] = n - BLOCK_IDS * (each - 1)
                ids = decode_blocks(words, at, sizes, book.bits, token, length)
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(4), batch.column(1),
                     pa.array([ids[e - k:e].tobytes() for k, e in zip(n, ends)], pa.binary())],
                    ["doc_id", "part", "n_tokens", "ids"])

    table = spark.read.parquet(f"{path}/ids")
    kind = table.schema["doc_id"].dataType.simpleString()
    return (table.select("doc_id", "n_tokens", "data", "blocks", "part")
            .mapInArrow(run, f"doc_id {kind}, part int, n_tokens bigint, ids binary"))


def index_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it.  Repeated ids follow
    one another; a null id comes first.
    """
    rows = stored(read_files(spark, path).select("doc_id", "part", "n_tokens", F.crc32("ids").alias("ids_crc32")),
                  "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row a file part.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = (Window.partitionBy("part").orderBy("doc_id", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inner", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32"))
