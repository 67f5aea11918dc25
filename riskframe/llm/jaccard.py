"""Exact similarity join on word shingles, with count vectors as points of an R-tree.

1. A text becomes the set of its distinct shingle hashes.  Equal sets are one node from here on.
2. Hashes are dealt into groups.  If two sets are similar, they differ in at most ``r`` shingles, so of any
   ``r + 1`` groups at least one has the same content in both.  Each set therefore names the contents of its
   first ``r + 1`` groups that are not empty, and similar sets always meet under one name.
3. Every set is compared with the lesser set that it shares most names with, then with a few others under each
   name.  Near copies thus fall into one component without listing their pairs.
4. Where a name still holds several components, the sets' group counts are points in an R-tree.  The overlap of
   two sets is at most the sum of the smaller counts, which skips most pairs.  Sets that remain close to another
   are sent whole to the task that compares them, and only links that join two components leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.components import connected_components
from riskframe.llm.exchange import bucket_count, by_bucket, pack, short_batches, small, unpack_all
from riskframe.llm.words import Words, mix, text_slices, window_hashes
from riskframe.session import cut_lineage

SHINGLE, PERCENT = 4, 85
COORDINATES = 64
LEAF, TILE = 32, 1024
SCOUTS = 4
SINGLE = 64
BATCH_NAMES = 250_000
BATCH_TEXTS = 256
BATCH_PAIRS = 8192
BUCKET_POINTS = 1 << 14
DEALT = pa.schema({"bucket": pa.int32(), "names": pa.binary(), "nodes": pa.binary(), "hubs": pa.binary()})
CLOSE = "bucket int, node bigint, part bigint, counts binary, groups array<int>"
SETS = "doc_id bigint, text_id bigint, n_shingles bigint, node bigint, counts binary, names array<bigint>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, size)
    for start, end in zip(words.offsets, words.offsets[1:]):
        if end - start >= size:
            yield np.unique(windows[start:end - size + 1])
        elif end > start:
            yield window_hashes(hashes[start:end], int(end - start))
        else:
            yield np.zeros(0, np.uint64)


def similar(common: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (n_a + n_b - common)


def group_names(items: np.ndarray, percent: int) -> np.ndarray:
    """Names of the group contents under which a set meets every similar set.

    Sizes are cut into classes of half an octave, each with its own number of groups.  A set also takes part in
    each class below in which a similar smaller set may be.  In small classes each shingle is a group.
    """
    n, names = len(items), []
    apart = (100 - percent) * (n + 100 * n // percent) // (100 + percent)
    level = int(np.floor(2 * np.log2(n) + 1e-9))
    while n <= (top := 2 ** ((level + 1) / 2) * 100 / percent) * 1.000001:
        if top <= SINGLE:
            content = items[:apart + 1]
        else:
            groups = np.uint64(int(1.25 * 2 * (100 - percent) * top / (100 + percent)) + 14)
            group = (items >> np.uint64(8)) % groups
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order].astype(np.int64), prepend=-1))
            content = np.add.reduceat(mix(items[order]), starts)[:apart + 1]
        names.append(mix(content ^ mix(np.array([level + 1000], np.uint64))))
        level -= 1
    return np.concatenate(names)


def count_vector(items: np.ndarray) -> np.ndarray:
    return np.bincount((items & np.uint64(COORDINATES - 1)).astype(np.int64), minlength=COORDINATES)


def text_profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: set size, set fingerprint (the node), group counts and names; nulls for an empty set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sizes, nodes, counts, names = [], [], [], []
                for items in shingle_sets(rows["text"], size):
                    sizes.append(len(items))
                    if len(items):
                        seal = mix(np.array([mix(items).sum(dtype=np.uint64) + np.uint64(len(items))]))
                        nodes.append(int(seal.view(np.int64)[0]))
                        counts.append(count_vector(items).astype("<u4").tobytes())
                        names.append(group_names(items, percent).view(np.int64))
                    else:
                        nodes.append(None), counts.append(None), names.append(None)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(counts, pa.binary()), pa.array(names, pa.list_(pa.int64()))],
                    names=["doc_id", "text_id", "n_shingles", "node", "counts", "names"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(profile, SETS)


def _links(names: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the distinct (name, node) pairs by name and node, and the place of each name's least node."""
    order = np.lexsort((nodes, names))
    new_name = np.ones(len(order), bool)
    new_name[1:] = np.diff(names[order]) != 0
    new = new_name.copy()
    new[1:] |= np.diff(nodes[order]) != 0
    least = order[new_name][np.cumsum(new_name) - 1]
    return order[new], least[new]


def shared_names(profiles: DataFrame, buckets: int) -> DataFrame:
    """``name, node, hub``: sets that share a name, each with a lesser one of them.

    Sets are first linked to the least one in their batch, and only that one goes on to the bucket of the
    name.  So a name that a third of all sets have costs its bucket one entry per batch.
    """

    def table(schema: pa.Schema, *columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(zip(schema.names, columns)), schema)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with a node, in runs of about ``BATCH_NAMES`` names, which bounds the memory of a task."""
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["node"]))
            run = np.cumsum(pc.list_value_length(batch["names"]).to_numpy().astype(np.int64)) // BATCH_NAMES
            starts = np.flatnonzero(np.diff(run, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(run)]):
                yield batch.slice(start, end - start)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            names = batch["names"].flatten().to_numpy()
            nodes = batch["node"].to_numpy()[pc.list_parent_indices(batch["names"]).to_numpy()]
            own, least = _links(names, nodes)
            names, nodes, hubs = names[own], nodes[own], nodes[least]
            first = nodes == hubs
            for chosen, keys in ((first, names), (~first, nodes)):
                sent = list(by_bucket((keys[chosen] % buckets).astype(np.int32), names[chosen], nodes[chosen], hubs[chosen]))
                yield table(DEALT, [b for b, _ in sent], [pack(c[0]) for _, c in sent], [pack(c[1]) for _, c in sent],
                            [None if chosen is first else pack(c[2]) for _, c in sent])

    def meet(bucket: pa.Table) -> pa.Table:
        settled, rest = bucket.filter(pc.is_valid(bucket["hubs"])), bucket.filter(pc.is_null(bucket["hubs"]))
        names, nodes = unpack_all(rest["names"], np.int64), unpack_all(rest["nodes"], np.int64)
        own, least = _links(names, nodes)
        own, least = own[nodes[own] != nodes[least]], least[nodes[own] != nodes[least]]
        columns = [(names[own], "names"), (nodes[own], "nodes"), (nodes[least], "hubs")]
        return pa.table([np.concatenate([found, unpack_all(settled[name], np.int64)]) for found, name in columns],
                        names=["name", "node", "hub"])

    return profiles.select("node", "names").mapInArrow(
        deal, "bucket int, names binary, nodes binary, hubs binary").groupBy("bucket").applyInArrow(
        meet, "name bigint, node bigint, hub bigint")


def close_points(counts: np.ndarray, labels: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points with different labels whose count vectors allow the asked similarity.

    The points are packed into leaves by size and then by their largest coordinate.  For two leaves the
    componentwise largest counts bound the overlap of every pair in them, so most leaf pairs end there.
    """
    sizes = counts.sum(axis=1, dtype=np.int64)
    order = np.lexsort((counts.argmax(axis=1), sizes))
    leaves = [order[i:i + LEAF] for i in range(0, len(order), LEAF)]
    high = np.array([counts[leaf].max(axis=0) for leaf in leaves])
    least = np.array([sizes[leaf].min() for leaf in leaves])
    for i, leaf in enumerate(leaves):
        bound = _overlap(high[i], high[i:])
        for j in i + np.flatnonzero(similar(bound, least[i], least[i:], percent)):
            common = _overlap(counts[leaf][:, None], counts[leaves[j]][None])
            near = similar(common, sizes[leaf][:, None], sizes[leaves[j]][None], percent)
            near &= labels[leaf][:, None] != labels[leaves[j]][None]
            a, b = np.nonzero(near)
            yield leaf[a], leaves[j][b]


def close_in_groups(groups: np.ndarray, nodes: np.ndarray, labels: np.ndarray, counts: np.ndarray,
                    percent: int) -> np.ndarray:
    """Distinct pairs of nodes with different labels and close counts in groups of at most ``LEAF`` points.

    ``groups`` must be sorted.  Such groups need no tree: all are paired at once, neighbours first.
    """
    sizes = counts.sum(axis=1, dtype=np.int64)
    found = [np.zeros((0, 2), np.int64)]
    for shift in range(1, min(LEAF, len(groups))):
        a = np.flatnonzero((groups[:-shift] == groups[shift:]) & (labels[:-shift] != labels[shift:]))
        b = a + shift
        pairs = np.stack([np.minimum(nodes[a], nodes[b]), np.maximum(nodes[a], nodes[b])], axis=1)
        _, once = np.unique(pairs, axis=0, return_index=True)
        for some in np.split(once, range(BATCH_PAIRS, len(once), BATCH_PAIRS)):  # bounds the memory of their counts
            near = similar(_overlap(counts[a[some]], counts[b[some]]), sizes[a[some]], sizes[b[some]], percent)
            found.append(pairs[some][near])
    return np.unique(np.concatenate(found), axis=0)


def close_pairs(groups: np.ndarray, nodes: np.ndarray, labels: np.ndarray, counts: np.ndarray,
                percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of nodes with different labels and close counts in any of the sorted ``groups``, a few at a time."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    members = np.diff(np.append(starts, len(groups)))
    few = np.repeat(members <= LEAF, members)
    pairs = close_in_groups(groups[few], nodes[few], labels[few], counts[few], percent)
    yield pairs[:, 0], pairs[:, 1]
    for start, n in zip(starts[members > LEAF], members[members > LEAF]):
        own = slice(start, start + n)
        for a, b in close_points(counts[own], labels[own], percent):
            yield nodes[own][a], nodes[own][b]


def joining_links(pairs: Iterator[tuple[np.ndarray, np.ndarray]], sets: list[np.ndarray], labels: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Those of the ``pairs`` of similar sets that join two labels not yet joined; there are fewer than labels."""
    ends = np.cumsum([len(items) for items in sets])
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    sets, marked = np.split(places.astype(np.int32), ends[:-1]), np.zeros(len(distinct), bool)
    labels, links = labels.copy(), []
    for left, right in pairs:
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        starts = np.flatnonzero(np.diff(left, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(left)]):
            a = left[start]
            marked[sets[a]] = True
            for b in right[start:end][labels[right[start:end]] != labels[a]]:
                if labels[a] != labels[b] and similar(
                        np.count_nonzero(marked[sets[b]]), len(sets[a]), len(sets[b]), percent):
                    links.append((int(a), int(b)))
                    labels[labels == labels[b]] = labels[a]
            marked[sets[a]] = False
    return links


def _points(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, COORDINATES)


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of the smaller counts of two sets, which their common shingles do not exceed."""
    return np.minimum(a, b).sum(axis=-1, dtype=np.int64)


def _texts(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, text``: the text of one document of each wanted node."""
    wanted = wanted.distinct().join(nodes, "node")
    wanted = small(cut_lineage(wanted.select("node", F.col("doc_id").alias("id"), "text_id")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    texts = texts.join(wanted, (F.col("doc_id").eqNullSafe(F.col("id"))) & (texts.text_id == wanted.text_id))
    return texts.select("node", "text")


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The node pairs ``(a, b)`` whose whole sets are similar.

    Count vectors settle most of them.  For the rest the texts of one document of each node are compared.
    """

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _points(batch["a_counts"]), _points(batch["b_counts"])
            near = similar(_overlap(a, b), a.sum(axis=1, dtype=np.int64), b.sum(axis=1, dtype=np.int64), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            near = []
            for row in range(len(batch)):
                if batch["b"][row] != last:
                    last, right = batch["b"][row], next(shingle_sets(batch["b_text"].slice(row, 1), size))
                left = next(shingle_sets(batch["a_text"].slice(row, 1), size))
                common = len(np.intersect1d(left, right, assume_unique=True))
                near.append(bool(similar(common, len(left), len(right), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    points = nodes.select("node", "counts")
    pairs = pairs.join(points.toDF("a", "a_counts"), "a").join(points.toDF("b", "b_counts"), "b")
    pairs = cut_lineage(pairs.mapInArrow(bounded, "a bigint, b bigint"))
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs)
    pairs = pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
    with short_batches(docs.sparkSession, BATCH_TEXTS):
        return cut_lineage(pairs.mapInArrow(compared, "a bigint, b bigint"))


def _closest(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each set and the one lesser set that it shares most names with (ties: the least set).

    Near copies share many names, so this one pair mostly settles a set, and its text is compared once.
    """
    common = shared.groupBy("node", "hub").agg(F.count("*").alias("n"))
    best = common.groupBy("node").agg(F.min(F.struct(-F.col("n"), "hub"))["hub"].alias("hub"))
    return best.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def name_members(shared: DataFrame) -> DataFrame:
    """``name, node``: all sets under each name, for one name of those that the same sets share.

    Near copies meet under dozens of names.  Names are told apart by the number and the combined hash of their
    sets, so equal ones are found without listing anyone's members, and a pair is tried once for all of them.
    """
    members = cut_lineage(shared.select("name", "node").union(shared.select("name", "hub")).distinct())
    kept = members.groupBy("name").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("seal")).groupBy(
        "n", "seal").agg(F.min("name").alias("name"))
    return cut_lineage(members.join(kept.select("name"), "name", "left_semi"))


def _mixed(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``name, node, part``: all sets under each name that still holds several components."""
    members = members.join(parts.toDF("node", "part"), "node", "left").select(
        "name", "node", F.coalesce("part", "node").alias("part"))
    mixed = members.groupBy("name").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    return members.join(mixed.select("name"), "name", "left_semi")


def _scouted(members: DataFrame) -> DataFrame:
    """Pairs of each set with a few others under its name, the same ones for the whole name.

    In a large group of near copies nearly every set is similar to one of them.
    """
    picked = [F.min_by(F.struct("node", "part"), F.xxhash64(F.lit(turn), "node")) for turn in range(SCOUTS)]
    scouts = members.groupBy("name").agg(F.array(*picked).alias("scouts"))
    pairs = members.join(scouts, "name").select("node", "part", F.explode("scouts").alias("other"))
    return pairs.where("part != other.part").select(
        F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()


def _unsettled(members: DataFrame, nodes: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Sets with close count vectors to one of another component under a name: a row for each bucket and set.

    A name with many sets is cut into tiles, and each pair of tiles is a group of its own.  Many small groups
    share a bucket.  Names with nearly the same sets mostly have the same least hash of a set, which picks the
    bucket, so a set that they share comes out once.  Where these are too many points, they get more buckets.
    """
    names = members.groupBy("name").agg(F.count("*").alias("n"), F.min(F.xxhash64("node")).alias("least"))
    slots = names.groupBy("least").agg(F.ceil(F.sum("n") / BUCKET_POINTS).alias("slots"))
    names = names.join(slots, "least").select("name", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"),
                                              F.xxhash64("least", F.pmod("name", "slots")).alias("place"))
    members = members.join(names, "name").join(nodes.select("node", "counts"), "node")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    members = members.select("name", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                             "node", "part", "counts", "place")
    members = members.withColumn("bucket", F.pmod(F.xxhash64("place", "i", "j"), F.lit(buckets))).drop("place")

    def search(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("name", "ascending"), ("i", "ascending"), ("j", "ascending")])
        keys = np.stack([bucket[c].to_numpy() for c in ("name", "i", "j")], axis=1)
        groups = np.cumsum(np.any(np.diff(keys, axis=0, prepend=keys[:1]) != 0, axis=1))
        _, first, place = np.unique(bucket["node"].to_numpy(), return_index=True, return_inverse=True)
        close = np.zeros(len(first), bool)
        for a, b in close_pairs(groups, place, bucket["part"].to_numpy(), _points(bucket["counts"]), percent):
            close[a] = close[b] = True
        order = np.argsort(place, kind="stable")
        order = order[close[place[order]]]
        ends = np.cumsum(np.bincount(place, minlength=len(first))[close])
        return bucket.select(["bucket", "node", "part", "counts"]).take(first[close]).append_column(
            "groups", pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(groups[order], pa.int32())))

    members = members.withColumn("bucket", F.col("bucket").cast("int"))
    return members.groupBy("bucket").applyInArrow(search, CLOSE)


def _joined(close: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar sets that join the components of each bucket of ``_unsettled``.

    The whole sets are compared where they meet, so neither close pairs nor links within a component are listed.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sets = pa.array([items.tobytes() for items in shingle_sets(rows["text"], size)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["node"], sets], names=["node", "items"])

    def compare(bucket: pa.Table) -> pa.Table:
        nodes, labels = bucket["node"].to_numpy(), bucket["part"].to_numpy()
        lists = bucket["groups"].combine_chunks()
        groups, place = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
        order = np.argsort(groups, kind="stable")
        groups, place = groups[order], place[order]
        pairs = close_pairs(groups, place, labels[place], _points(bucket["counts"])[place], percent)
        sets = [np.frombuffer(items, np.uint64) for items in bucket["items"].to_pylist()]
        links = np.array(joining_links(pairs, sets, labels, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    close = cut_lineage(close)
    with short_batches(docs.sparkSession, BATCH_TEXTS):
        sets = _texts(close.select("node"), nodes, docs).mapInArrow(whole, "node bigint, items binary")
        return cut_lineage(close.join(sets, "node").groupBy("bucket").applyInArrow(compare, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Two documents link when their sets of distinct ``size``-word shingles (A-Z in lower case) have a Jaccard
    similarity of at least ``percent``.  ``component_id`` is the least id that links reach.  A text of fewer
    words is one shingle; null and empty texts have none and link with nothing.  Rows that repeat an id keep
    a row each; a row without an id takes part and gets the least id of its component, or null.  An empty table
    gives an empty result.  Sets are told apart by 64-bit fingerprints.
    """
    profiles = cut_lineage(text_profiles(docs, size, percent))
    nodes = profiles.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_id", "counts")).alias("least")).select("node", "least.*")
    buckets = bucket_count(docs)
    shared = cut_lineage(shared_names(profiles, buckets))
    parts = connected_components(verified(_closest(shared), nodes, docs, size, percent))
    members = name_members(shared)
    found = verified(_scouted(_mixed(members, parts)), nodes, docs, size, percent)
    parts = connected_components(parts.toDF("a", "b").union(found))
    more = _joined(_unsettled(_mixed(members, parts), nodes, 4 * buckets, percent), nodes, docs, size, percent)
    parts = connected_components(parts.toDF("a", "b").union(more))
    rows = profiles.select("doc_id", "n_shingles", "node").join(parts, "node", "left").select(
        "doc_id", "n_shingles", "node", F.coalesce("component", "node").alias("part"))
    least = rows.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "part", "left").select(
        "doc_id", "n_shingles", F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("least"))
        .alias("component_id"))


def one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The document with the least id of every group of similar ones, with all its columns.

    Rows that repeat both id and text stay once.  Rows without an id stay unless they are such a repeat.
    """
    repeats = similar_documents(docs, size, percent).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
