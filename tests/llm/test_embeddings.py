"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from riskframe.llm.embeddings import similar_vectors


def test_links_match_all_cosines(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(150, 16))
    near = base[:100] + random.normal(size=(100, 16)) * 0.08
    vectors = np.concatenate([base, near, base[:20]])
    rows = [(k, [float(x) for x in v], k % 50 % 3) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0], 1),
           (905, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in similar_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    links = near.sum(axis=1) - 1
    got = np.array([found[k].n_links for k in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum() > 0
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k, *_ in odd)
    assert similar_vectors(table.limit(0)).count() == 0
