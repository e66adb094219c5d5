"""Pair searches against brute force over small made-up rows."""

import numpy as np
import pytest

from fleetcast.llm import links, simhash, vectors
from fleetcast.llm.common import WorkTables


def groups(linked):
    """Smallest row reachable from each row of a boolean matrix."""
    reach = linked | np.eye(len(linked), dtype=bool)
    for _ in range(len(linked).bit_length()):
        reach = reach @ reach
    return reach.argmax(axis=1)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(400)]
    edges = spark.createDataFrame([*chain, *star, (5000, 5001), (5001, 5000), (7, 7)], "a long, b long")
    rows = links.components(edges, WorkTables(spark, "test")).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(len, sizes.values())) == [2, 301, 401] and len(rows) == 704


@pytest.mark.parametrize("tile_rows", [4000, 20])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(links.deal_tiles, "__defaults__", (tile_rows, 500))
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**64, 150, np.uint64)
    near = np.repeat(prints[:3], 60)
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near), np.uint64)
    prints = np.concatenate([prints, near, prints[:20]])
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "doc_id long, own long")
    found = {r["fp"]: r["component_id"] for r in
             simhash.link_fingerprints(rows, "doc_id", "own", 4, WorkTables(spark, "test")).collect()}
    want = groups(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert [found[int(p)] for p in prints.view(np.int64)] == want.tolist()


def test_one_row_of_each_group_stays(make_docs, odd_texts):
    texts = odd_texts + [(10, "a b c d e f"), (11, "A  B\nc d e f"), (12, "something else entirely, with words")]
    docs = make_docs(texts)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) and {r["fingerprint"] for r in rows if r["doc_id"] in (0, 1, 2)} == {"0" * 16}
    assert {r["component_id"] for r in rows if r["doc_id"] in (10, 11)} == {10}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 4
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [10_000, 15])
def test_vector_links_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(6, 8))
    rows = np.concatenate([rng.normal(size=(60, 8)), base.repeat(15, axis=0) + rng.normal(size=(90, 8)) * 0.08])
    rows = np.concatenate([rows, rows[:10], rows[:5] * 2]).astype(np.float32)
    labels = [int(x) for x in rng.integers(0, 2, len(rows))]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] + [1.0] * 7, 1), (903, [None] + [1.0] * 7, 1),
           (904, rows[0].tolist(), None), (905, [1.0, 2.0], 1), (906, [], 0)]
    data = spark.createDataFrame([*((i, x.tolist(), labels[i]) for i, x in enumerate(rows)), *odd],
                                 "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vectors.near_vectors(data).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    want = groups(linked)
    assert [found[i]["n_links"] for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == want.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _, _ in odd)
    assert vectors.near_vectors(data.limit(0)).count() == 0
