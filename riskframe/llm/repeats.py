"""Removal of passages that repeat from earlier documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.exchange import bucket_count, by_bucket, pack, unpack_all
from riskframe.llm.words import Words, mix, text_slices, window_hashes, window_starts

PHRASE = 13
FOUND = pa.schema({"part": pa.int32(), "hashes": pa.binary(), "docs": pa.binary()})
ENTRIES = pa.schema({"bucket": pa.int32(), "hashes": pa.binary(), "docs": pa.binary(), "settled": pa.bool_()})
CUT = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()})


def _later(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have their phrase in a smaller document, and which come first of their phrase.

    Entries must be in ascending order of ``docs``.
    """
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.diff(hashes[order]) != 0
    least = docs[order[new]][np.cumsum(new) - 1]
    later, first = np.empty(len(order), bool), np.empty(len(order), bool)
    later[order], first[order] = docs[order] > least, new
    return later, first


def _packed(buckets: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> tuple[list, list, list]:
    """Bucket numbers, and for each the packed hashes and document ids."""
    sent = list(by_bucket(buckets.astype(np.int32), hashes, docs))
    return [b for b, _ in sent], [c[0].tobytes() for _, c in sent], [pack(c[1]) for _, c in sent]


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64), unpack_all(rows["docs"], np.int64)


def repeated_phrases(docs: DataFrame, parts: int, size: int = PHRASE) -> DataFrame:
    """``part, hashes, docs``: phrases of documents that a smaller document has as well.

    All phrases of all documents form the reference text, cut into blocks by phrase hash.  Every
    document is looked up in every block that can hold one of its phrases.  A phrase is first settled
    inside its batch of documents: only its smallest holder goes to the block, all others are repeats
    already.  So a passage that a third of all documents share costs a block one entry per batch, and
    no task ever holds all its places.  The answers are packed by ``doc_id`` modulo ``parts``.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                rows = rows.take(pc.sort_indices(rows["doc_id"]))
                words = Words(rows["text"])
                hashes = window_hashes(words.hashes(), size)[window_starts(words.counts, size)]
                ids = np.repeat(rows["doc_id"].to_numpy(), np.maximum(words.counts - size + 1, 0))
                later, first = _later(hashes, ids)
                for chosen, buckets in ((later, ids % parts), (first, hashes % np.uint64(parts))):
                    columns = _packed(buckets[chosen], hashes[chosen], ids[chosen])
                    yield pa.RecordBatch.from_pydict(
                        dict(zip(ENTRIES.names, [*columns, [chosen is later] * len(columns[0])])), ENTRIES)

    def look_up(block: pa.Table) -> pa.Table:
        hashes, ids = _entries(block.filter(pc.invert(block["settled"])))
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        later, _ = _later(hashes, ids)
        columns = _packed(ids[later] % parts, hashes[later], ids[later])
        found = pa.Table.from_pydict(dict(zip(FOUND.names, columns)), FOUND)
        settled = block.filter(block["settled"]).select(["bucket", "hashes", "docs"])
        return pa.concat_tables([found, settled.rename_columns(FOUND.names)])

    entries = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        index, "bucket int, hashes binary, docs binary, settled boolean")
    return entries.groupBy("bucket").applyInArrow(look_up, "part int, hashes binary, docs binary")


def covered_words(words: Words, ids: np.ndarray, hashes: np.ndarray, docs: np.ndarray,
                  size: int = PHRASE) -> np.ndarray:
    """Mark every word that lies in a repeated phrase.

    Each phrase of a text is looked up by its hash.  Marked runs may join phrases that different earlier
    documents hold.  ``ids`` are the texts' documents; ``hashes`` and ``docs`` list repeated phrases.
    """
    edges = np.zeros(len(words.index) + 1, np.int32)
    starts = window_starts(words.counts, size)
    owner = np.repeat(ids, np.maximum(words.counts - size + 1, 0))
    maybe = np.isin(owner, docs)
    starts, owner = starts[maybe], owner[maybe]
    if len(starts):
        # A phrase and its document in one number: equal only for the same phrase in the same document.
        phrases = window_hashes(words.hashes(), size)[starts] ^ mix(owner.view(np.uint64) + np.uint64(1))
        copied = starts[np.isin(phrases, hashes ^ mix(docs.view(np.uint64) + np.uint64(1)))]
        edges += np.bincount(copied, minlength=len(edges)).astype(np.int32)
        edges -= np.bincount(copied + size, minlength=len(edges)).astype(np.int32)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, size: int = PHRASE) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: texts without the words that repeat a smaller document.

    A word goes if any ``size`` consecutive words around it also occur in a document with a smaller
    id; this is judged on the given texts, not on what is left.  Kept words are joined by one space.
    Null and empty texts have no words.  Rows without an id are neither cut nor compared; rows that
    share an id are never repeats of each other.  An empty table gives an empty result.
    """
    parts = bucket_count(docs)
    found = repeated_phrases(docs, parts, size)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        hashes, holders = _entries(found)
        results = []
        for batch in texts.combine_chunks().to_batches():
            for rows in text_slices(batch):
                words = Words(rows["text"])
                named = pc.is_valid(rows["doc_id"]).to_numpy(zero_copy_only=False)
                ids = pc.fill_null(rows["doc_id"], 0).to_numpy()
                keep = ~(covered_words(words, ids, hashes, holders, size) & np.repeat(named, words.counts))
                kept = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
                flat = words.distinct.take(pa.array(words.index[keep]))
                lists = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), flat)
                results.append(pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(words.counts), pa.array(words.counts - np.diff(kept)),
                     pc.binary_join(lists, " ")], names=CUT.names))
        return pa.Table.from_batches(results, CUT)

    part = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(parts)).cast("int")
    texts = docs.select(part.alias("part"), "doc_id", "text").groupBy("part")
    return texts.cogroup(found.groupBy("part")).applyInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
