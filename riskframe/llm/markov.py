"""A hidden Markov language model: latent states emit word classes, and classes emit words.

Frequent words are classes of their own; the others are grouped by their ending.  Within a class words
follow their smoothed counts.  The model's probability of a text is therefore the unigram probability times a
factor that depends on classes only, and exact counts of rare words never have to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.exchange import bucket_count, by_bucket, pack, short_batches, unpack_all
from riskframe.llm.words import Words, mix, text_slices
from riskframe.session import cut_lineage

STATES = 8
#: The most frequent words are classes of their own: this share of the vocabulary, and at least so many.
COMMON_SHARE, COMMON = 0.05, 20_000
TAILS = 1024
SAMPLE_DOCS, SAMPLE_ROUNDS = 2_000, 12
#: Training ends when a round adds less than this to the mean log likelihood of a token.
SETTLED = 1e-3
SEQUENCE, CHUNK = 512, 700_000
BATCH_RUNS = 8
ADDED = 0.1
PRIOR = 200.0
WORD_BUCKET_BYTES = 64 << 20
CELLS = 1 << 14


def word_codes(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word, and the number of its ending, which the code carries."""
    if not len(distinct):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ending = pc.utf8_slice_codeunits(distinct, -3).to_numpy(zero_copy_only=False)
    tail = mix(pd.util.hash_array(ending, categorize=False)) % np.uint64(TAILS)
    codes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
    return codes & ~np.uint64(TAILS - 1) | tail, tail.astype(np.int64)


def encode(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token its class and word code, and the offsets of the texts; every text gets an end.

    Classes are: the common words, given by their sorted codes, then ``TAILS`` endings, then the end.
    """
    words = Words(texts, lower=True)
    codes, tail = word_codes(words.distinct)
    place = np.searchsorted(common, codes)
    own = place < len(common)
    own[own] = common[place[own]] == codes[own]
    classes = np.where(own, place, len(common) + tail).astype(np.int32)
    ends = words.offsets[1:]
    classes = np.insert(classes[words.index], ends, len(common) + TAILS)
    return classes, np.insert(codes[words.index], ends, 0), words.offsets + np.arange(len(words.offsets))


@dataclass
class Chain:
    """Start and transition probabilities, and ``ratios``: P(class | state) over P(class)."""

    start: np.ndarray
    moves: np.ndarray
    ratios: np.ndarray

    def forward(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each sequence's probability over that of independent classes.

        The recursion is scaled at every step, so that no length underflows.  All sequences advance
        together, the longest first, so the shorter ones drop off the end.
        """
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        first, total = offsets[:-1][order], np.zeros(len(sizes))
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.tile(self.start, (len(sizes), 1))
        for step, n in enumerate(active):
            state = state[:n] @ self.moves if step else state[:n]
            state *= self.ratios[classes[first[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log(scale)
        result = np.empty(len(sizes))
        result[order] = total
        return result

    def expected(self, classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected numbers of starts, transitions and emissions in some sequences."""
        return self.evaluated(classes, offsets)[1:]

    def evaluated(self, classes: np.ndarray, offsets: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """The sum of what ``forward`` gives for some sequences, and their expected numbers.

        Tokens are put in order of their place in a sequence, so each step works on neighbouring numbers.
        """
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        first = offsets[:-1][order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        starts = np.cumsum(active) - active
        classes = classes[np.concatenate([np.zeros(0, np.int64), *(first[:n] + step for step, n in enumerate(active))])]
        chance = np.take(np.ascontiguousarray(self.ratios.T), classes, axis=1)
        seen, scales, moves = np.empty_like(chance), np.empty(len(classes)), np.zeros_like(self.moves)
        state, forth = self.start[:, None], np.ascontiguousarray(self.moves.T)
        for step, (start, n) in enumerate(zip(starts, active)):
            own = slice(start, start + n)
            state = np.multiply(forth @ state[:, :n] if step else state, chance[:, own], out=seen[:, own])
            state /= state.sum(axis=0, out=scales[own])
        chance /= scales
        for start, after, n in zip(starts[-2::-1], starts[:0:-1], active[:0:-1]):
            own, later = slice(start, start + n), chance[:, after:after + n]
            moves += seen[:, own] @ later.T
            back = self.moves @ later
            seen[:, own] *= back
            chance[:, own] *= back
        emitted = np.stack([np.bincount(classes, weights, len(self.ratios)) for weights in seen])
        return float(np.log(scales).sum()), seen[:, :len(sizes)].sum(axis=1), moves * self.moves, emitted

    @classmethod
    def fitted(cls, starts: np.ndarray, moves: np.ndarray, emitted: np.ndarray, share: np.ndarray) -> Chain:
        """Probabilities from expected counts; ``share`` is P(class), to which rare evidence is drawn."""
        given = (emitted + PRIOR * share) / (emitted.sum(axis=1, keepdims=True) + PRIOR)
        return cls((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
                   np.ascontiguousarray((given / share).T))


def sequences(offsets: np.ndarray) -> np.ndarray:
    """Offsets that also cut every text after each ``SEQUENCE`` tokens, for training."""
    cuts = [np.arange(a, b, SEQUENCE) for a, b in zip(offsets, offsets[1:])]
    return np.concatenate([*cuts, offsets[-1:]])


def class_shares(counts: np.ndarray) -> np.ndarray:
    return (counts + ADDED) / (counts + ADDED).sum()


def common_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of the common words, and exact counts of all classes, from all rows.

    Words are dealt to buckets by their code and counted there.  A small table of how many words have which count
    gives the least count of a common word; words with equal counts are treated alike.
    """
    buckets = np.uint64(bucket_count(docs, bucket_bytes=WORD_BUCKET_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = Words(rows["text"], lower=True)
                codes, _ = word_codes(words.distinct)
                counts = np.bincount(words.index, minlength=len(codes)).astype(np.int64)
                sent = list(by_bucket((mix(codes) % buckets).astype(np.int32), codes, counts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in sent], pa.int32()),
                     *[pa.array([pack(c[k]) for _, c in sent], pa.binary()) for k in range(2)]],
                    names=["bucket", "codes", "counts"])

    def add_up(bucket: pa.Table) -> pa.Table:
        codes, place = np.unique(unpack_all(bucket["codes"], np.uint64), return_inverse=True)
        counts = np.bincount(place, unpack_all(bucket["counts"], np.int64), len(codes)).astype(np.int64)
        return pa.table({"codes": pa.array([pack(codes)], pa.binary()), "counts": pa.array([pack(counts)], pa.binary())})

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, words = np.unique(unpack_all(batch["counts"], np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(words)], names=["n", "words"])

    counted = cut_lineage(docs.select("text").mapInArrow(deal, "bucket int, codes binary, counts binary").groupBy(
        "bucket").applyInArrow(add_up, "codes binary, counts binary"))
    sizes = counted.mapInArrow(spread, "n bigint, words bigint").groupBy("n").agg(
        F.sum("words").alias("words")).orderBy(F.desc("n")).toArrow()
    reached = np.cumsum(sizes["words"].to_numpy())
    wanted = max(COMMON, int(COMMON_SHARE * reached[-1])) if len(reached) else 0
    least = int(sizes["n"][min(np.searchsorted(reached, wanted), len(reached) - 1)].as_py()) if len(reached) else 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, counts = unpack_all(batch["codes"], np.uint64), unpack_all(batch["counts"], np.int64)
            often = counts >= least
            endings = (codes[~often] & np.uint64(TAILS - 1)).astype(np.int64)
            tails = np.bincount(endings, counts[~often], TAILS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([pack(x)], pa.binary()) for x in (codes[often], counts[often], tails)],
                                             names=["codes", "counts", "tails"])

    chosen = counted.mapInArrow(choose, "codes binary, counts binary, tails binary").toArrow()
    codes, counts = unpack_all(chosen["codes"], np.uint64), unpack_all(chosen["counts"], np.int64)
    tails = unpack_all(chosen["tails"], np.int64).reshape(-1, TAILS).sum(axis=0)
    order = np.argsort(codes)
    return codes[order], np.concatenate([counts[order], tails, [docs.count()]]).astype(float)


def first_chain(texts: pa.Array, common: np.ndarray, share: np.ndarray, states: int, seed: int = 42) -> Chain:
    """Baum-Welch from a random start on a bounded sample of texts; classes not seen there favour no state."""
    classes, _, offsets = encode(texts, common)
    counts = np.bincount(classes, minlength=len(share))
    own = class_shares(counts)
    random = np.random.default_rng(seed)
    ratios = random.gamma(2.0, 0.5, (len(share), states))
    chain = Chain(np.full(states, 1 / states), np.full((states, states), 0.2 / states) + 0.8 * np.eye(states),
                  ratios / (own @ ratios))
    for _ in range(SAMPLE_ROUNDS):
        chain = Chain.fitted(*chain.expected(classes, sequences(offsets)), own)
    ratios = np.where(counts[:, None] > 0, chain.ratios, 1.0)
    return Chain(chain.start, chain.moves, ratios / (share @ ratios))


def class_runs(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The classes of all texts, written once for all rounds: ``classes, cuts`` for each run of about ``CHUNK`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                classes, _, offsets = encode(rows["text"], shared.value)
                cuts = sequences(offsets)
                edges = np.unique(np.searchsorted(cuts, [*range(0, cuts[-1], CHUNK), cuts[-1]]))
                runs = [(classes[cuts[a]:cuts[b]].tobytes(), (cuts[a:b + 1] - cuts[a]).astype(np.int64).tobytes())
                        for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*runs)], names=["classes", "cuts"])

    return cut_lineage(docs.select("text").mapInArrow(number, "classes binary, cuts binary"))


def corpus_counts(runs: DataFrame, chain: Chain) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Log likelihood and expected starts, moves and emissions, summed over all ``class_runs``.

    Every task returns as many numbers as the model has, so there are only a few tasks for each core.
    """
    context, states = runs.sparkSession.sparkContext, len(chain.start)
    shared = context.broadcast(chain)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        total, starts, moves, emitted = 0.0, np.zeros(states), np.zeros((states, states)), np.zeros(chain.ratios.T.shape)
        for batch in batches:
            for classes, cuts in zip(batch["classes"], batch["cuts"]):
                found = chain.evaluated(np.frombuffer(classes.as_buffer(), np.int32), np.frombuffer(cuts.as_buffer(), np.int64))
                total, starts, moves = total + found[0], starts + found[1], moves + found[2]
                emitted += found[3]
        values = np.concatenate([[total], starts, moves.ravel(), emitted.ravel()]).astype(np.float32)
        parts = [values[k:k + CELLS].tobytes() for k in range(0, len(values), CELLS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["part", "sums"])

    def add_up(part: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x, np.float32).astype(float) for x in part["sums"].to_pylist())
        return pa.table({"part": part["part"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    few = runs.coalesce(2 * context.defaultParallelism)
    with short_batches(runs.sparkSession, BATCH_RUNS):
        sums = few.mapInArrow(count, "part int, sums binary").groupBy("part").applyInArrow(
            add_up, "part int, sums binary").toArrow().sort_by("part")  # one number for each in the model
    shared.destroy()
    values = np.frombuffer(b"".join(sums["sums"].to_pylist()))
    if not len(values):
        values = np.zeros(1 + states + states ** 2 + chain.ratios.size)
    total, starts, moves, emitted = np.split(values, np.cumsum([1, states, states ** 2]))
    return float(total[0]), starts, moves.reshape(states, states), emitted.reshape(states, -1)


PARTIAL = "id bigint, text_id bigint, logs double, known bigint, ending int, types bigint"


def rare_words(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Exact counts of all words that are not common, used where they are made.

    Words are dealt to buckets by their code.  A bucket has the training count ``c`` of each of its words and returns
    for every document the sum of ``log10(c + 0.1)`` over its tokens and how many have ``c > 0``, and for every
    ending the number of words known from training.
    """
    buckets = np.uint64(bucket_count(docs, bucket_bytes=WORD_BUCKET_BYTES))
    shared = docs.sparkSession.sparkContext.broadcast(common)
    columns = ["bucket", "ids", "text_ids", "train", "codes"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                classes, codes, offsets = encode(rows["text"], shared.value)
                rare = (classes >= len(shared.value)) & (classes < len(shared.value) + TAILS)
                owner = np.repeat(np.arange(len(rows)), np.diff(offsets))[rare]
                codes = codes[rare]
                fields = [rows[c].to_numpy(zero_copy_only=False)[owner] for c in ("id", "text_id", "train")]
                sent = list(by_bucket((mix(codes) % buckets).astype(np.int32), *fields, codes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in sent], pa.int32()),
                     *[pa.array([pack(c[k]) for _, c in sent], pa.binary()) for k in range(4)]], names=columns)

    def look_up(bucket: pa.Table) -> pa.Table:
        ids, texts = unpack_all(bucket["ids"], np.int64), unpack_all(bucket["text_ids"], np.int64)
        train, codes = unpack_all(bucket["train"], np.int8), unpack_all(bucket["codes"], np.uint64)
        words, place = np.unique(codes, return_inverse=True)
        counts = np.bincount(place, train, len(words))
        new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1])])[:len(ids)])
        logs = np.add.reduceat(np.log10(counts + ADDED)[place], new)
        known = np.add.reduceat((counts > 0)[place].astype(np.int64), new)
        ending = (words[counts > 0] & np.uint64(TAILS - 1)).astype(np.int64)
        found = pa.table({"id": ids[new], "text_id": texts[new], "logs": logs, "known": known})
        totals = pa.table({"ending": pa.array(np.arange(TAILS), pa.int32()), "types": np.bincount(ending, minlength=TAILS)})
        both = pa.concat_tables([found, totals], promote_options="default")
        return both.select(["id", "text_id", "logs", "known", "ending", "types"])

    packed = docs.select("id", "text_id", F.col("train").cast("tinyint").alias("train"), "text").mapInArrow(
        deal, "bucket int, ids binary, text_ids binary, train binary, codes binary")
    return packed.groupBy("bucket").applyInArrow(look_up, PARTIAL)


def score_texts(docs: DataFrame, train: Column, states: int = STATES) -> DataFrame:
    """Log10 probability of every text under the hidden Markov model and under its unigram base.

    Returns ``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score``.  Rows where ``train`` holds teach the
    model.  Only its first parameters come from about ``SAMPLE_DOCS`` of them; then Baum-Welch rounds over all of
    them fit the states until the likelihood settles.  All counts are exact, also those that make a word common.

    A-Z count as lower case.  Null and empty texts are just an end.  Repeated rows are scored alike, and rows
    that share an id but not the text are apart.  Without training rows all words are unknown.
    """
    text_id = F.coalesce(F.xxhash64("text"), F.lit(0))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), text_id.alias("text_id"),
                       F.coalesce(train, F.lit(False)).alias("train"), "text")
    training = docs.where("train")
    common, exact = common_words(training)
    share, tokens = class_shares(exact), exact.sum()
    part = F.pmod(F.xxhash64("id", "text_id"), F.lit(1_000_000)) / 1_000_000
    sample = training.where(part < SAMPLE_DOCS / max(1.0, exact[-1])).select("text").toArrow()["text"]
    chain = first_chain(pc.fill_null(sample.combine_chunks(), ""), common, share, states)
    runs = class_runs(training, common)
    before, settled = -np.inf, False
    while not settled:
        likelihood, *expected = corpus_counts(runs, chain)
        chain = Chain.fitted(*expected, share)
        settled = not likelihood - before > SETTLED * tokens
        before = likelihood

    rare = cut_lineage(rare_words(docs, common))
    types = rare.where("ending is not null").groupBy("ending").agg(F.sum("types").alias("types")).toArrow()
    kinds = np.zeros(len(exact))
    kinds[len(common) + types["ending"].to_numpy()] = types["types"].to_numpy()
    single = np.ones(len(exact), bool)
    single[len(common):-1] = False
    vocabulary = kinds.sum() + (exact[single] > 0).sum()
    divisor = tokens + ADDED * (vocabulary + 1)
    # The words of a class share its probability by count + 0.1, as does one word that is not known.
    mass = np.where(single, exact + ADDED, exact + ADDED * (kinds + 1)) / divisor
    given = chain.ratios * share[:, None]
    logs = np.where(single, np.log10(exact + ADDED), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(
        (common, Chain(chain.start, chain.moves, given / mass[:, None]), logs, single & (exact > 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, chain, logs, known = shared.value
        for batch in batches:
            for rows in text_slices(batch):
                classes, _, offsets = encode(rows["text"], common)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["id"], rows["text_id"], rows["train"], pa.array(np.diff(offsets)),
                     pa.array(np.add.reduceat(logs[classes], offsets[:-1])),
                     pa.array(np.add.reduceat(known[classes].astype(np.int64), offsets[:-1])),
                     pa.array(chain.forward(classes, offsets) / np.log(10))],
                    names=["doc_id", "id", "text_id", "train", "n_tokens", "logs", "known", "gain"])

    scored = docs.mapInArrow(score, "doc_id bigint, id bigint, text_id bigint, train boolean, n_tokens bigint, "
                                    "logs double, known bigint, gain double")
    copies = F.count("*").over(Window.partitionBy("id", "text_id"))
    rare = rare.where("ending is null").groupBy("id", "text_id").agg(
        F.sum("logs").alias("rare_logs"), F.sum("known").alias("rare_known"))
    scored = scored.withColumn("copies", copies).join(rare, ["id", "text_id"], "left")
    base = F.col("logs") + F.coalesce(F.col("rare_logs") / F.col("copies"), F.lit(0.0)) \
        - F.col("n_tokens") * float(np.log10(divisor))
    known = F.col("known") + F.coalesce(F.col("rare_known") / F.col("copies"), F.lit(0)).cast("bigint")
    return scored.select("doc_id", F.col("train").alias("trained"), "n_tokens", known.alias("n_known"),
                         F.lit(int(tokens)).cast("bigint").alias("train_tokens"), base.alias("base_score"),
                         (base + F.col("gain")).alias("score"))
