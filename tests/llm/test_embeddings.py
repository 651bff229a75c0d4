import numpy as np
import pytest

from eventide.llm import embeddings
from tests.llm.test_simhash import plain_components


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_links_equal_brute_force(spark, block_rows):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 16))
    near = [(i, (centres[i % 12] + pick.normal(size=16) * 0.22).astype(np.float32).tolist(), [None, 1, 2][i % 3] if i > 200 else 1) for i in range(240)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [None] + [1.0] * 15, 1), (905, [1.0] * 15, 1),
           (906, [float("inf")] * 16, 1), (907, near[0][1], 1), (907, near[0][1], 1), (908, [x * 4 for x in near[0][1]], 1)]
    rows = near + odd
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, size int")
    got = embeddings.near_duplicates(vectors, block_rows=block_rows).collect()

    def linked(a, b):
        (_, x, k), (_, y, m) = rows[a], rows[b]
        if a == b or k is None or k != m or not x or not y or None in x or None in y or len(x) != len(y):
            return False
        x, y = np.array(x, np.float64), np.array(y, np.float64)
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(np.isfinite(size) and size > 0 and x @ y / size >= 0.93)

    root = plain_components(range(len(rows)), linked)
    want = [(r[0], sum(linked(i, j) for j in range(len(rows))), min(rows[j][0] for j in root if root[j] == root[i])) for i, r in enumerate(rows)]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted(want)
    assert embeddings.near_duplicates(vectors.limit(0)).count() == 0


def test_only_open_pairs_need_full_precision():
    """Pairs right at the threshold are decided in double precision."""
    angle = np.arccos(0.93)
    left = np.array([[1.0, 0.0]])
    right = np.array([[np.cos(angle + d), np.sin(angle + d)] for d in (-1e-7, 1e-7, -0.5, 0.5)])
    pairs = [(int(a), int(b)) for i, j in embeddings.tile_links(left, right, 0.93) for a, b in zip(i, j)]
    assert pairs == [(0, 0), (0, 2)]
