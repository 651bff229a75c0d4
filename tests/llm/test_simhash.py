import random

import numpy as np
import pytest
import xxhash

from eventide.llm import simhash
from eventide.llm.components import connected_components
from tests.llm.rows import ODD, documents, prose


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("text", [None, "", " ", "One", "One two", "One Two THREE", "É É é e", prose(1, 500)])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("spread", [64, 9])
def test_all_links_survive_the_tree(spread):
    """Random points, and a dense cloud that no vantage point divides well."""
    pick = np.random.default_rng(spread)
    base = pick.integers(0, 1 << 63, 40, np.uint64)
    points = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << pick.integers(0, spread, 40, np.uint64)) for _ in range(60))]))
    tree = simhash.VantageTree(points[::3], 3, 2)
    links = [(here[i], here[r]) for _, here in tree.route(points) for i, r in enumerate(simhash.link_points(here, 2))]
    place = {p: i for i, p in enumerate(points.tolist())}
    left, right = (np.array([place[int(x[k])] for x in links]) for k in (0, 1))
    got = simhash.merge_pairs(np.arange(points.size), left, right)
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    assert np.array_equal(got, simhash.merge_pairs(np.arange(points.size), i, j))


def test_groups_on_odd_rows(spark):
    base = prose(2, 400)
    near = base.replace(base.split()[200], "changed", 1)
    docs = documents(spark, [*ODD, (20, base, "a"), (21, near, "a"), (19, base.upper(), "b")])
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    ids = {}
    for row in got:
        ids.setdefault(row.fp % 2**64, []).append(row)
    root = plain_components(list(ids), lambda a, b: (a ^ b).bit_count() <= 2)
    for fp, rows in ids.items():
        least = min(r.doc_id for other, rs in ids.items() if root[other] == root[fp] for r in rs if r.doc_id is not None) if any(
            r.doc_id is not None for other, rs in ids.items() if root[other] == root[fp] for r in rs) else None
        assert {r.component_id for r in rows} == {least}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(root.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_nothing(spark):
    pick = random.Random(3)
    chain = list(range(100, 160))
    pick.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((1, n) for n in range(2, 40)), (70, 70), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    sets = {}
    for row in found:
        sets.setdefault(row.root, set()).add(row.node)
    assert sorted(map(sorted, sets.values())) == [list(range(1, 40)), list(range(100, 160))]
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
