"""Near-duplicate vectors against all pairs."""

import numpy as np

from strata.llm.vectors import link_vectors


def test_links_equal_brute_force_with_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = []
    for label in (0, 1, None):
        centres = rng.normal(size=(12, 8))
        for i in range(150):
            rows.append((len(rows), (centres[i % 12] + rng.normal(size=8) * rng.choice([0.03, 0.15, 1])).tolist(), label))
    rows += [(1000 + i, rows[3][1], 0) for i in range(30)] + [(1030, [2 * x for x in rows[3][1]], 0)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [nan] + [1.0] * 7, [inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)]
    usable = [v is not None and label is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, label in rows]
    links = {i: set() for i in range(len(rows))}
    for i, (_, v, label) in enumerate(rows):
        for j in range(i):
            _, w, other = rows[j]
            if usable[i] and usable[j] and label == other and len(v) == len(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    component = list(range(len(rows)))
    for _ in rows:
        component = [min([component[i], *(component[j] for j in links[i])]) for i in range(len(rows))]
    expected = {rows[i][0]: (len(links[i]), rows[component[i]][0]) for i in links}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    for shard in (40, 8192):
        got = link_vectors(table, shard_rows=shard, recall=1.0).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert link_vectors(table.limit(0)).count() == 0
