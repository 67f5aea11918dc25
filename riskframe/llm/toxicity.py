"""Toxicity scores from a learned lexicon, matched in spite of misspelling and weighed by context."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.jaccard import shingle_sets
from riskframe.llm.words import Words, mix, text_slices
from riskframe.session import cut_lineage

TRAINING_ROWS = 20_000
MINIMA, BAND, ALIKE = 32, 4, 0.8
MIN_DOCS, PURITY, SHORTEST = 8, 0.9, 4
FUZZY_LENGTH, FUZZY_WEIGHT = 5, 0.7
CONTEXT, QUOTED_WEIGHT = 6, 0.25
THRESHOLD = 0.3
REPORTING = {"said", "says", "wrote", "writes", "called", "quote", "quoted", "quoting", "quotes", "replied"}
QUOTES = "\"'“”‘’«»„"
EDGES = ".,;:!?()[]{}<>*_~-…" + QUOTES


class Matcher:
    """Levenshtein automata of all terms at once, intersected with the trie of the lexicon.

    A stem matches every word that begins with it.  A whole term also matches words one edit away: a letter
    more, less or other, or two neighbours swapped.  States are sets of (trie node, edits, letter due) and are
    made when a word first needs them, so that a word costs one lookup a letter until no term is possible.
    """

    DEAD, STEM, MOST_STATES = 0, 1, 50_000

    def __init__(self, stems: list[str], fuzzy: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.stems = {self._add(term) for term in stems}
        self.fuzzy = {self._add(term) for term in fuzzy}
        self._reset()

    def _add(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def _reset(self) -> None:
        start = self._skip({(0, 0, "")})
        self.moves: list[dict[str, int]] = [{}, {}, {}]
        self.numbers, self.sets = {start: 2}, [frozenset(), frozenset(), start]

    def _skip(self, states: set) -> frozenset:
        """Also the states after a left-out letter."""
        left_out = {(child, 1, "") for node, edits, due in states if not edits and not due
                    for child in self.children[node].values()}
        return frozenset(states | left_out)

    def _step(self, state: int, letter: str) -> int:
        new = set()
        for node, edits, due in self.sets[state]:
            if due:
                if due == letter:
                    new.add((node, edits, ""))
                continue
            if letter in self.children[node]:
                new.add((self.children[node][letter], edits, ""))
            if not edits:
                new.add((node, 1, ""))
                for other, child in self.children[node].items():
                    new.add((child, 1, ""))
                    if other != letter and letter in self.children[child]:
                        new.add((self.children[child][letter], 1, other))
        if any(not edits and node in self.stems for node, edits, _ in new):
            found = self.STEM
        elif not new:
            found = self.DEAD
        else:
            key = self._skip(new)
            found = self.numbers.setdefault(key, len(self.sets))
            if found == len(self.sets):
                self.sets.append(key)
                self.moves.append({})
        self.moves[state][letter] = found
        return found

    def __call__(self, word: str) -> float:
        """1 for a term, ``FUZZY_WEIGHT`` for a misspelled one, else 0."""
        if len(self.sets) > self.MOST_STATES:
            self._reset()
        state = 2
        for letter in word:
            after = self.moves[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 2:
                return float(state)
        return FUZZY_WEIGHT if any(node in self.fuzzy and not due for node, _, due in self.sets[state]) else 0.0


@dataclass
class ToxicityModel:
    stems: list[str] = field(default_factory=list)
    fuzzy: list[str] = field(default_factory=list)
    ordinary: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: np.array([-6.0, 4.0, 0.0]))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


def _quoted(words: list[str], at: int) -> bool:
    """Whether the word at a place is quoted or reported rather than used."""
    if words[at][0] in QUOTES or words[at][-1] in QUOTES:
        return True
    before, after = words[max(0, at - CONTEXT):at], words[at + 1:at + 1 + CONTEXT]
    opened = sum(w[0] in QUOTES for w in before) > sum(w[-1] in QUOTES for w in before)
    return (opened and any(w[-1] in QUOTES for w in after)) or any(w.strip(EDGES) in REPORTING for w in before)


def evidence(texts: pa.Array, match: Matcher, ordinary: set[str]) -> np.ndarray:
    """Two numbers per text: the weight of all terms, and that weight per hundred words, both as logarithms.

    A term that is quoted or reported counts ``QUOTED_WEIGHT``.
    """
    words = Words(texts, lower=True)
    distinct = words.distinct.to_pylist()
    weight = np.zeros(len(distinct))
    for number, word in enumerate(distinct):
        word = word.strip(EDGES)
        if word and word not in ordinary:
            weight[number] = match(word)
    hits = np.flatnonzero(weight[words.index] > 0) if len(distinct) else np.zeros(0, int)
    total = np.zeros(len(texts))
    owner = np.searchsorted(words.offsets, hits, side="right") - 1
    for at, text in zip(hits, owner):
        low = max(words.offsets[text], at - CONTEXT)
        near = [distinct[k] for k in words.index[low:min(words.offsets[text + 1], at + CONTEXT + 1)]]
        total[text] += weight[words.index[at]] * (QUOTED_WEIGHT if _quoted(near, at - low) else 1)
    return np.stack([np.log1p(total), np.log1p(100 * total / np.maximum(words.counts, 1))], axis=1)


def _lexicon(toxic: Counter, clean: Counter, longest: int = 24) -> tuple[list[str], list[str]]:
    """Stems, and those of them that are whole words and may be misspelled.

    A prefix is a candidate if at least ``MIN_DOCS`` documents have words with it and ``PURITY`` of them are toxic.  Of each
    candidate's longer forms the longest that is as frequent is kept: the whole term, or the stem of its forms.
    """
    bad, good = Counter(), Counter()
    for counts, into in ((toxic, bad), (clean, good)):
        for word, n in counts.items():
            for end in range(SHORTEST, min(len(word), longest) + 1):
                into[word[:end]] += n
    pure = {p for p, n in bad.items() if n >= MIN_DOCS and n >= PURITY * (n + good[p])}
    stems = set()
    for prefix in sorted(pure, key=len):
        if prefix[:-1] not in pure:
            longer = [p for p in pure if p.startswith(prefix) and bad[p] >= PURITY * bad[prefix]]
            stems.add(max(longer, key=len))
    fuzzy = [s for s in stems if len(s) >= FUZZY_LENGTH and toxic[s] >= PURITY * bad[s]]
    return sorted(stems), sorted(fuzzy)


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (labels - p) - ridge * weights)
    return weights


def shingle_minima(texts: pa.Array) -> np.ndarray:
    """For each text the least hash of its four-word shingles under ``MINIMA`` hash functions."""
    salts = mix(np.arange(1, MINIMA + 1, dtype=np.uint64))[:, None]
    return np.array([mix(items ^ salts).min(axis=1, initial=2**64 - 1) for items in shingle_sets(texts, 4)],
                    np.uint64).reshape(-1, MINIMA)


def near_copies(minima: np.ndarray) -> np.ndarray:
    """Which texts are near copies of an earlier one: at least ``ALIKE`` of their minima agree.

    That share estimates the Jaccard similarity.  Texts are compared with the first one that has the same ``BAND``
    minima in a row, once for every such band.
    """
    copy = np.zeros(len(minima), bool)
    for start in range(0, MINIMA, BAND):
        left = np.flatnonzero(~copy)
        _, first, group = np.unique(minima[left, start:start + BAND], axis=0, return_index=True, return_inverse=True)
        hub = left[first[group.ravel()]]
        copy[left] = (hub != left) & ((minima[left] == minima[hub]).mean(axis=1) >= ALIKE)
    return copy


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn the lexicon and the weights of its evidence from labelled documents.

    At most ``rows`` labelled documents are used, picked by a hash of their id.  Of near copies with
    the same label only the one with the least text hash teaches.  Rows without a label, id or text teach nothing.  Without any
    toxic and any clean example the model scores all texts near 0.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    picked = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows))
    sample = docs.select("doc_id", "text").where("text is not null").join(picked, "doc_id")
    sample = sample.select("text", (F.col("toxic") > 0).cast("int").alias("toxic"), F.xxhash64("text").alias("text_id"))
    sample = cut_lineage(sample.dropDuplicates(["text_id", "toxic"]))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                minima = [x.tobytes() for x in shingle_minima(rows["text"])]
                yield pa.RecordBatch.from_arrays([rows["text_id"], rows["toxic"], pa.array(minima, pa.binary())],
                                                 names=["text_id", "toxic", "minima"])

    sketches = sample.mapInArrow(sketch, "text_id bigint, toxic int, minima binary").toArrow().sort_by("text_id")
    copies = []
    for toxic in (0, 1):
        rows_of = sketches.filter(pc.equal(sketches["toxic"], toxic))
        minima = np.frombuffer(b"".join(rows_of["minima"].to_pylist()), np.uint64).reshape(-1, MINIMA)
        copies += [(text_id, toxic) for text_id in rows_of["text_id"].to_numpy()[near_copies(minima)].tolist()]
    copies = docs.sparkSession.createDataFrame(copies, "text_id bigint, toxic int")
    texts = sample.join(F.broadcast(copies), ["text_id", "toxic"], "left_anti").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic > 0].update({w.strip(EDGES) for w in text.lower().split()})
        for toxic in (0, 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts[toxic]), pa.string()), pa.array([toxic] * len(counts[toxic]), pa.int32()),
                 pa.array(list(counts[toxic].values()), pa.int64())], names=["word", "toxic", "n"])

    words = texts.mapInArrow(count, "word string, toxic int, n bigint").groupBy("word", "toxic").agg(F.sum("n").alias("n"))
    table = words.toArrow()  # the vocabulary of the bounded sample
    counts = Counter(), Counter()
    for word, toxic, n in zip(*(table[c].to_pylist() for c in ("word", "toxic", "n"))):
        counts[toxic][word] = n
    stems, fuzzy = _lexicon(counts[1], counts[0])
    match = Matcher(stems, fuzzy)
    ordinary = {word for word in counts[0] if 0 < match(word) < 1}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, density = evidence(batch["text"], match, ordinary).T
            yield pa.RecordBatch.from_arrays([pa.array(total), pa.array(density), batch["toxic"]],
                                             names=["total", "density", "toxic"])

    rows = texts.mapInArrow(weigh, "total double, density double, toxic int").toArrow()
    labels = rows["toxic"].to_numpy() > 0
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel()
    features = np.stack([rows["total"].to_numpy(), rows["density"].to_numpy()], axis=1)
    return ToxicityModel(stems, fuzzy, ordinary, _logistic(features, labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """All rows with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on); such columns are replaced.

    Null and empty texts hold no evidence and get the lowest score.
    """
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Matcher(model.stems, model.fuzzy)
        for batch in batches:
            for rows in text_slices(batch):
                scores = model.scores(evidence(rows["text"], match, model.ordinary))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    names=[*rows.schema.names, "score", "predicted"])

    more = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *more]))


def without_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Matcher(model.stems, model.fuzzy)
        for batch in batches:
            for rows in text_slices(batch):
                scores = model.scores(evidence(rows["text"], match, model.ordinary))
                yield rows.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
