"""Document operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tokenizers import Tokenizer

import corpus_pipeline
from riskframe.llm import contamination, jaccard, markov, mixing, repeats, sharding, tokens, toxicity

SCHEMA = "doc_id bigint, text string, source string, score string"
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: near copies, shared passages, a very long text, empty, null and repeated rows."""
    pick = random.Random(7)
    pool = [f"{a}{b}" for a in ("Ka", "lo", "mi", "tu", "sé") for b in ("n", "ra", "x\x1cy", "ß", "d,", "ov", "q.")]
    texts = [" ".join(pick.choices(pool, k=pick.choice([3, 4, 5, 20, 60, 90, 200]))) for _ in range(30)]
    texts += [texts[k % 30].replace(" ", "\n", 1) + (" extra" if k % 3 else "") for k in range(30)]
    for k in range(6):
        changed = texts[9].split()
        changed[k::40] = ["new"] * len(changed[k::40])
        texts.append(" ".join(changed))
    texts += [texts[0] + " " + " ".join(pick.choices(pool, k=9000)), "", None, "  \t ", "one", "ONE", "a b c"]
    rows = [(k * 3, text, f"s{k % 4}" if k % 9 else None, "kept") for k, text in enumerate(texts)]
    return [*rows, rows[0], rows[40], (None, texts[5], "s1", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = words_of((text or "").translate(LOWER))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= 85 * len(left | right):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(list)
    for (doc_id, *_), g in zip(rows, group):
        least[g] += [doc_id] if doc_id is not None else []
    expected = Counter((r[0], len(s), min(least[g], default=None)) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, jaccard.similar_documents(docs).collect())) == expected
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {m for _, _, m in expected}


def test_search_for_near_sets_holds_few_counts_at_once():
    random_state = np.random.default_rng(1)
    counts = np.repeat(random_state.poisson(3, (3000, jaccard.COORDINATES)), 16, axis=0)
    counts = (counts + (random_state.random(counts.shape) < 0.1)).astype("<u4")
    nodes = random_state.permutation(len(counts))
    column = pa.array([row.tobytes() for row in counts], pa.binary())
    tracemalloc.start()
    pairs = jaccard.close_in_groups(np.repeat(np.arange(3000), 16), nodes, nodes, jaccard._points(column), 85)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pairs) == 3000 * 16 * 15 // 2
    assert peak < 6 * column.nbytes


@pytest.mark.parametrize("size, percent, changed, groups", [(4, 85, 30, 60), (4, 85, 1, 1), (5, 80, 60, 60), (5, 80, 1, 1)])
def test_many_close_sets_give_few_rows(spark, size, percent, changed, groups):
    """60 texts that share most words: no two are similar after many changes each, all are after one."""
    whole = [f"w{k}" for k in range(400)]
    rows = []
    for n in range(60):
        words = list(whole)
        words[4 * n:4 * n + changed] = [f"new{n}_{k}" for k in range(changed)]
        rows.append((n, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert len({r.component_id for r in jaccard.similar_documents(docs, size, percent).collect()}) == groups
    profiles = jaccard.text_profiles(docs, size, percent).cache()
    nodes = profiles.select("node", "doc_id", "text_id", "counts")
    members = nodes.selectExpr("explode(array(1L, 2L, 3L)) name", "node", "node part")
    close = jaccard._unsettled(members, nodes, 8, percent).cache()
    assert close.count() <= 3 * len(rows)
    assert jaccard._joined(close, nodes, docs, size, percent).count() <= 3 * (len(rows) - groups)


def test_pipeline_drops_near_copies(spark):
    """Of 500 words, 40 in one stretch or 11 scattered ones differ from the first text; 60 in one stretch are too many."""
    whole = [f"w{k}" for k in range(500)]
    changes = [[], range(200, 240), range(20, 500, 45), range(200, 260)]
    rows = [(n, " ".join(f"new{n}_{k}" if k in changed else word for k, word in enumerate(whole)))
            for n, changed in enumerate(changes)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 3}


def test_every_close_pair_shares_a_name():
    random_state = np.random.default_rng(3)
    for size in (1, 2, 6, 7, 13, 40, 64, 90, 400, 3000):
        whole = np.unique(random_state.integers(0, 2**63, size * 2, dtype=np.uint64))
        for _ in range(10):
            cut = int(size * 0.15)
            a, b = np.sort(whole[:size]), np.sort(np.concatenate([whole[:size - cut]]))
            assert np.intersect1d(jaccard.group_names(a, 85), jaccard.group_names(b, 85)).size
            random_state.shuffle(whole)


def test_remove_repeats(docs, rows):
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        for k in range(len(words) - 12 if doc_id is not None else 0):
            key = tuple(words[k:k + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, gone = words_of(text), set()
        for k in range(len(words) - 12 if doc_id is not None else 0):
            if first[tuple(words[k:k + 13])] < doc_id:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[doc_id, len(words), len(gone), kept] += 1
    assert Counter(map(tuple, repeats.remove_repeats(docs).collect())) == expected


def test_mix(docs, rows, nothing):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert all(r.size == 0 or 0 <= r.copies <= 3 for r in found)
    total, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in found:
        total[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(total[s] - target[s]) <= 1.01 * largest[s] + 1 for s in target)
    assert sorted(found, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(nothing).count() == 0


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 890)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a and c stop at three times their size; b and null share the other 1670 by 2 to 5.
    assert found == pytest.approx({"a": 300, "c": 30, "b": 1670 * 2 / 7, None: 1670 * 5 / 7})


def test_token_blocks(spark, docs, rows, nothing, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.token_blocks(docs, path).write.parquet(str(tmp_path / "t"))
    found = tokens.token_checksums(tokens.read_tokens(spark, str(tmp_path / "t"))).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        texts[doc_id].append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    for r in found:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in texts[r.doc_id]
        start += r.n_tokens
    tokens.token_blocks(nothing, path).write.parquet(str(tmp_path / "none"))
    assert tokens.read_tokens(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("step", [1, 3, 1000, 10**7])
def test_elias_fano(step):
    ends = np.cumsum(np.random.default_rng(step).integers(0, step + 1, 500))
    ids, index = tokens.read_block(tokens.write_block(np.arange(7), ends))
    assert list(ids) == list(range(7)) and list(index.values()) == list(ends)
    assert [index.select(k) for k in range(500)] == list(ends)


def test_contamination(spark, docs, nothing):
    item = [f"w{k}" for k in range(20)]
    other = list(item)
    other[5], other[9] = "x", "y"
    texts = {1: "before " + " ".join(item).upper() + " after", 2: " ".join(other[:13]), 3: " ".join(item[:12]),
             4: " ".join(item[::-1]), 5: None, 6: "", 7: " ".join(item[7:] + ["end"])}
    extra = docs.select("doc_id", "text").limit(0).union(spark.createDataFrame(list(texts.items()), "d bigint, t string"))
    tests = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (1, " ".join(item))],
                                  "item_id bigint, text string")
    found = contamination.contaminated_documents(extra, tests).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 13), (2, 1, 11), (7, 1, 13)]
    assert {r.doc_id for r in contamination.without_contamination(extra, tests).collect()} == {3, 4, 5, 6}
    assert contamination.contaminated_documents(nothing, tests).count() == 0


def test_short_items_and_odd_ids(spark):
    """Short items count only whole; rows with a missing or shared id are judged by their own text."""
    item = " ".join(f"w{k}" for k in range(15))
    texts = [(1, "so The Cat  sat, then"), (2, "the cat ran"), (3, "the"), (None, item), (None, "clean"), (4, item),
             (4, "clean as well"), (5, "a b c d e f g h i j k l"), (6, "a b c d e f g h i j k x l"), (7, None), (8, "")]
    docs = spark.createDataFrame([(*row, "kept") for row in texts], "doc_id bigint, text string, item_id string")
    tests = spark.createDataFrame([(1, item), (2, "the cat sat,"), (3, "a b c d e f g h i j k l"), (4, ""), (5, None)],
                                  "item_id bigint, text string")
    found = contamination.contaminated_documents(docs.select("doc_id", "text"), tests).collect()
    assert {tuple(r) for r in found} == {(1, 2, 3), (None, 1, 13), (4, 1, 13), (5, 3, 12)} and len(found) == 4
    kept = contamination.without_contamination(docs, tests)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {row for row in texts if row not in {
        texts[0], (None, item), (4, item), texts[7]}}


def test_shards(docs, rows):
    names = [f"n{k}" for k in range(7)]
    before, after = sharding.fill_table(names, 997), sharding.fill_table(names[:-1], 997)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 6) < 997 * 0.15
    placed = sharding.assign_shards(docs, names, 997)
    assert placed.count() == len(rows) and all(before[r.slot] == r.shard for r in placed.collect())
    with pytest.raises(ValueError):
        sharding.fill_table(names, 100)


def test_likelihoods_count_words_exactly(docs, rows):
    from pyspark.sql import functions as F

    found = markov.score_texts(docs, F.col("doc_id") % 2 == 0, states=3).collect()
    texts = [(r[0], [*words_of((r[1] or "").translate(LOWER)), None]) for r in rows]
    counts = Counter(w for doc_id, words in texts if doc_id is not None and doc_id % 2 == 0 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    expected = Counter((doc_id, len(words), sum(counts[w] > 0 for w in words), total, round(sum(
        np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words), 4)) for doc_id, words in texts)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(np.isfinite(r.score) for r in found)


def test_common_words_come_from_all_documents(spark, monkeypatch):
    """Each text has its own frequent word, so no part of the texts shows which words are frequent."""
    monkeypatch.setattr(markov, "COMMON", 40)
    rows = [(f"Own{k} " * (50 + k) + f"once{k} " + " ".join(f"rare{k}_{n}" for n in range(9)),) for k in range(40)]
    common, exact = markov.common_words(spark.createDataFrame(rows, "text string").repartition(3))
    codes, _ = markov.word_codes(pa.array([f"own{k}" for k in range(40)]))
    assert dict(zip(common.tolist(), exact.tolist())) == {c: 50 + k for k, c in enumerate(codes.tolist())}
    assert exact[40:-1].sum() == 400 and exact[-1] == 40
    monkeypatch.setattr(markov, "COMMON", 1)
    monkeypatch.setattr(markov, "COMMON_SHARE", 0.05)
    common, _ = markov.common_words(spark.createDataFrame(rows, "text string"))
    assert len(common) == 22  # of 440 words


def test_forward_matches_all_paths():
    chain = markov.Chain(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), np.array([[1.0, 2], [0.5, 3], [2, 1]]))
    classes = np.array([0, 2, 1, 1, 0])
    total = 0.0
    for path in np.ndindex(2, 2, 2):
        chance = chain.start[path[0]] * chain.ratios[0, path[0]]
        for a, b, c in zip(path, path[1:], classes[1:]):
            chance *= chain.moves[a, b] * chain.ratios[c, b]
        total += chance
    assert chain.forward(classes, np.array([0, 3, 3, 5]))[0] == pytest.approx(np.log(total))
    starts, moves, emitted = chain.expected(classes, np.array([0, 3, 5]))
    assert (starts.sum(), moves.sum(), emitted.sum()) == pytest.approx((2, 3, 5))


def test_training_rounds_read_texts_once(spark, monkeypatch):
    """Rounds work on written class numbers, whose runs add up to the same numbers as all texts at once."""
    pick = random.Random(2)
    texts = [" ".join(f"w{pick.randrange(50)}" for _ in range(n)) for n in (0, 1, 40, 511, 512, 1300, 7)] + [None]
    common = np.sort(markov.word_codes(pa.array([f"w{k}" for k in range(20)]))[0])
    ratios = np.random.default_rng(1).gamma(2.0, 0.5, (len(common) + markov.TAILS + 1, 2))
    chain = markov.Chain(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), ratios)
    classes, _, offsets = markov.encode(pa.array(texts), common)
    cuts = markov.sequences(offsets)
    monkeypatch.setattr(markov, "CHUNK", 600)
    runs = markov.class_runs(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), common)
    assert runs.columns == ["classes", "cuts"]
    found = markov.corpus_counts(runs, chain)
    assert found[0] == pytest.approx(chain.forward(classes, cuts).sum(), rel=1e-5)
    for part, whole in zip(found[1:], chain.expected(classes, cuts)):
        assert np.allclose(part, whole, rtol=1e-5, atol=1e-5)


def test_toxicity(spark):
    """The insults and texts are made up for the test."""
    pick = random.Random(1)
    rows = []
    for k in range(400):
        words = [f"{pick.choice('bdfgk')}{pick.choice('aeiou')}{pick.randrange(99)}" for _ in range(30)]
        if k % 4 == 0:
            words[pick.randrange(30)] = pick.choice(["blockhead", "Nitwitted!", "nitwitting"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    texts = {1: "you blockhead", 2: "you blokchead", 3: "such nitwittery", 4: "a fine day", 5: None, 6: "",
             7: "the teacher said that blockhead is a rude word"}
    given = spark.createDataFrame([(k, t, "s") for k, t in texts.items()], "doc_id bigint, text string, score string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(given, model).collect()}
    assert min(scores[1], scores[2], scores[3]) >= 0.3 > max(scores[4], scores[5], scores[6])
    assert scores[7] < scores[1]
    assert toxicity.without_toxicity(given, model).columns == given.columns
    nobody = toxicity.fit_toxicity(given.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0))
    assert all(r.predicted == 0 for r in toxicity.score_toxicity(given, nobody).collect())


def test_only_near_copies_teach_once(spark):
    """The insults and texts are made up for the test.  All texts have the same least and greatest word hashes."""
    pool = [f"w{k}" for k in range(300)]
    hashed = spark.createDataFrame([(w,) for w in pool], "w string").selectExpr("w", "xxhash64(w) h").orderBy("h").collect()
    ends, pick = [hashed[0].w, hashed[-1].w], random.Random(5)
    rows = [(k, " ".join(ends + pick.choices(pool, k=40) + ["blockhead"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(200)]
    copied = " ".join(text for _, text, toxic in rows[1:6] if not toxic)
    rows += [(200 + k, f"{copied} last{k} nitwit", 1) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.stems == ["blockhead"]


def test_encoder_forgets_words_without_changing_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spec = open(path, encoding="utf-8").read()
    encode, plain = tokens.Encoder(spec, 1), Tokenizer.from_str(spec)
    rng = np.random.default_rng(0)
    for size in (0, 5, 30, 60, 5, 30):
        texts = [" ".join(f"Wörd{k}-x" for k in rng.integers(0, 80, n)) for n in rng.integers(0, 20, size)] + [None]
        ids, ends = encode(pa.array(texts, pa.string()))
        expected = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
        assert ids.tolist() == sum(expected, []) and ends.tolist() == np.cumsum([len(e) for e in expected]).tolist()
    assert len(encode.keys) < 120
