"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchlake.llm import embeddings
from dispatchlake.llm.embeddings import calibrated, near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, node int, copies string"


def around(rng, centre, cosine):
    """A random unit vector at the given cosine with ``centre``."""
    side = rng.standard_normal(len(centre))
    side -= side @ centre * centre
    return cosine * centre + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def brute_force(rows, least=0.95):
    """(n_links, component_id) of each row by comparing all pairs."""
    unit = [None] * len(rows)
    for k, (_, v, *_) in enumerate(rows):
        if v and None not in v and np.isfinite(v).all() and any(v):
            unit[k] = np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float))
    close = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= least
    links = [[j for j in range(len(rows)) if j != i and close(unit[i], unit[j])] for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((rows[i][0], len(links[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return sorted(map(str, out))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    vectors = []
    for size, cosine in ((60, 0.99), (9, 0.985), (2, 0.97)):
        centre = around(rng, np.eye(24)[0], 0.0)
        vectors += [around(rng, centre, cosine) for _ in range(size)]
    # A chain whose ends are not linked with each other.
    vectors += [np.cos(a) * np.eye(24)[3] + np.sin(a) * np.eye(24)[4] for a in np.arange(12) * 0.2]
    vectors += list(rng.standard_normal((80, 24)))
    vectors += [vectors[0]] * 40 + [3 * vectors[1], -vectors[2]]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [1.0], [2.0], [1.0, 1.0], [3e38] * 24]
    found = [(1000 - i, [float(x) for x in v], 0, "x") for i, v in enumerate(vectors)]
    return found + [(i, v, 0, "x") for i, v in enumerate(odd)] + [found[5], found[5], (None, found[5][1], 0, "x"), (None, [-1.0], 0, "x"), (None, None, 0, "x")]


@pytest.mark.parametrize("part_rows", [embeddings.PART_ROWS, 25])
def test_equals_comparing_all_pairs(spark, rows, part_rows, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_ROWS", part_rows)
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str((r.vec_id, r.n_links, r.component_id)) for r in found) == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert near_duplicate_vectors(frame.filter("false")).count() == 0
    assert [tuple(r) for r in near_duplicate_vectors(frame.filter(F.col("embedding").isNull() & (F.col("vec_id") == 0))).collect()] == [(0, 0, 0, True)]


@pytest.mark.parametrize("rows", [100, 1_000_000])
def test_pairs_at_the_least_cosine_are_found(rows):
    projections = calibrated(rows, 64, 0.95)
    rng = np.random.default_rng(8)
    pairs = [(a, around(rng, a, 0.95)) for a in (v / np.linalg.norm(v) for v in rng.standard_normal((1000, 64)))]
    both = np.float32([a for a, _ in pairs] + [b for _, b in pairs])
    counts, _ = projections.shared(*projections.ends(both, projections.directions(64)), np.arange(1000), np.arange(1000, 2000))
    assert projections.required > 1 and (counts >= projections.required).mean() > 0.95
