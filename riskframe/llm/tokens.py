"""Tokenised corpora as binary blocks: a joined array of token ids with compressed boundaries."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.words import Words, text_slices

BLOCK_IDS = 1 << 20
CACHED_WORDS = 1_500_000
HASH_KEYS = ("0123456789123456", "6543219876543210")
SAMPLE = 64
HEADER = struct.Struct("<4sBBHQQ")
BLOCKS = "part int, first bigint, doc_ids array<bigint>, n_ids bigint, data binary"


class EliasFano:
    """A rising sequence in about ``2 + log2(universe / n)`` bits a value, with random access.

    Low bits are stored as they are; the high parts form a bit string in which value ``i`` is the
    one-bit at position ``high(i) + i``.  The place of every 64th one-bit is stored as well, so
    ``select`` reads only a few bytes from there.
    """

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.width, self.low, self.high, self.samples = n, width, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(width)) & 1 == 1, bitorder="little")
        ones = (values >> width) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, width, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """Value ``i``."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        skipped = int(np.unpackbits(self.high[byte:byte + 1], bitorder="little")[:at % 8].sum())
        left += skipped
        while left >= (ones := int(self.high[byte]).bit_count()):
            left -= ones
            byte += 1
        bit = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left]
        first = i * self.width
        part = np.unpackbits(self.low[first // 8:(first + self.width + 7) // 8], bitorder="little")
        part = part[first % 8:first % 8 + self.width].astype(np.int64)
        return ((byte * 8 + int(bit) - i) << self.width) + int((part << np.arange(self.width)).sum())

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(self.low, bitorder="little")[:self.n * self.width].astype(np.int64)
        low = (low.reshape(self.n, self.width) << np.arange(self.width)).sum(axis=1)
        return ((ones - np.arange(self.n)) << self.width) + low


def write_block(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """One block: header, low bits, high bits, samples, then ids of 2 or 4 bytes.

    ``ends`` holds the position after each document's last id.
    """
    index = EliasFano.encode(ends)
    size = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    head = HEADER.pack(b"TOKB", size, index.width, 0, index.n, len(index.high))
    return b"".join([head, index.low.tobytes(), index.high.tobytes(), index.samples.tobytes(),
                     ids.astype(f"<u{size}").tobytes()])


def read_block(data: bytes) -> tuple[np.ndarray, EliasFano]:
    """The ids and the document ends of a block; nothing is copied."""
    magic, size, width, _, n, n_high = HEADER.unpack_from(data)
    if magic != b"TOKB":
        raise ValueError("not a token block")
    at = HEADER.size
    low = np.frombuffer(data, np.uint8, (n * width + 7) // 8, at)
    high = np.frombuffer(data, np.uint8, n_high, at := at + len(low))
    samples = np.frombuffer(data, "<u4", -(-n // SAMPLE), at := at + n_high)
    ids = np.frombuffer(data, f"<u{size}", -1, at + samples.nbytes)
    return ids, EliasFano(n, width, low, high, samples)


class Encoder:
    """Token ids of whole batches; each distinct word is encoded once and remembered.

    Valid for tokenizers that never join characters across white space and drop white space itself.  Words are
    remembered by two 64-bit hashes in sorted arrays, about 30 bytes each.  Once there are more than ``CACHED_WORDS``,
    those not met since the last time are forgotten.
    """

    def __init__(self, spec: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(spec), end_id
        self._keep(np.zeros(0, int), *[np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)], np.zeros(0, np.uint32))

    def _keep(self, chosen: np.ndarray, keys: np.ndarray, checks: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
              pool: np.ndarray) -> None:
        """Remember only the chosen words."""
        self.keys, self.checks, self.sizes = keys[chosen], checks[chosen], sizes[chosen]
        before = np.cumsum(self.sizes) - self.sizes
        self.pool = pool[np.repeat(starts[chosen] - before, self.sizes) + np.arange(int(self.sizes.sum()))]
        self.starts, self.met = before, np.zeros(len(chosen), bool)

    def _find(self, keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, and whether it is known."""
        place = np.searchsorted(self.keys, keys)
        at = np.minimum(place, len(self.keys) - 1)
        known = (self.keys[at] == keys) & (self.checks[at] == checks) if len(self.keys) else np.zeros(len(keys), bool)
        return place, known

    def _learn(self, words: pa.Array, keys: np.ndarray, checks: np.ndarray) -> None:
        if len(self.keys) + len(words) > CACHED_WORDS:
            self._keep(np.flatnonzero(self.met), self.keys, self.checks, self.starts, self.sizes, self.pool)
        codes = [code.ids for code in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        starts = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(codes), np.uint32, int(sizes.sum()))])
        order = np.argsort(keys, kind="stable")
        place = np.searchsorted(self.keys, keys[order])
        for name, values in (("keys", keys), ("checks", checks), ("starts", starts), ("sizes", sizes), ("met", np.ones(len(keys), bool))):
            setattr(self, name, np.insert(getattr(self, name), place, values[order]))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and the position after each text."""
        words = Words(texts)
        values = words.distinct.to_numpy(zero_copy_only=False)
        keys, checks = (pd.util.hash_array(values, hash_key=key, categorize=False) if len(values) else np.zeros(0, np.uint64)
                        for key in HASH_KEYS)
        place, known = self._find(keys, checks)
        self.met[place[known]] = True
        if not known.all():
            new = np.flatnonzero(~known)
            self._learn(words.distinct.take(pa.array(new)), keys[new], checks[new])
            place, known = self._find(keys, checks)
        starts, sizes = np.append(self.starts[place], len(self.pool)), np.append(self.sizes[place], 1)
        index = np.insert(words.index.astype(np.int64), words.offsets[1:], len(values))
        took = sizes[index]
        before = np.cumsum(took) - took
        pool = np.append(self.pool, np.uint32(self.end_id))
        ids = pool[np.repeat(starts[index] - before, took) + np.arange(int(took.sum()))]
        last = words.offsets[1:] + np.arange(len(texts))
        return ids, (before + took)[last]


@lru_cache(maxsize=1)
def shared_encoder(spec: str, end_id: int) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that later tasks know the words of earlier ones."""
    return Encoder(spec, end_id)


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Token blocks of all texts in ascending ``doc_id`` order; to be written as a table.

    Every document ends with ``end_id``.  Null and empty texts hold only that id.  Documents without
    an id come first; those that share an id are ordered by a hash of their text.  A block closes once it has a million
    ids, so a task holds one block and one batch of texts, and a lost task only repeats its range.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = shared_encoder(spec.value, end_id), TaskContext.get().partitionId(), 0
        names, arrays, ends, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            data = write_block(np.concatenate(arrays), np.concatenate(ends))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([names], pa.list_(pa.int64())), pa.array([size], pa.int64()),
                 pa.array([data], pa.binary())],
                names=["part", "first", "doc_ids", "n_ids", "data"])

        for batch in batches:
            for rows in text_slices(batch):
                ids, stops = encode(rows["text"])
                doc_ids, done, base = rows["doc_id"].to_pylist(), 0, 0
                while done < len(stops):
                    upto = max(done + 1, int(np.searchsorted(stops, base + BLOCK_IDS - size)))
                    names += doc_ids[done:upto]
                    arrays.append(ids[base:stops[upto - 1]])
                    ends.append(stops[done:upto] - base + size)
                    size, base, done = size + len(arrays[-1]), int(stops[upto - 1]), upto
                    if size >= BLOCK_IDS or done < len(stops):
                        yield close()
                        first, names, arrays, ends, size = first + size, [], [], [], 0
        if names:
            yield close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    laid = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return laid.mapInArrow(blocks, BLOCKS)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of a written table, each with ``start``: the number of ids in all blocks before it."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = F.broadcast(parts.select("part", before.alias("before")))  # one small row for each write task
    return blocks.join(parts, "part").withColumn("start", F.col("before") + F.col("first"))


def token_checksums(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in blocks from ``read_tokens``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, index = read_block(batch["data"][row].as_py())
                ends = index.values()
                starts = np.concatenate([[0], ends[:-1]])
                wide = ids.astype("<u4")
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(starts + batch["start"][row].as_py()),
                     pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.select("doc_ids", "start", "data").mapInArrow(
        check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
