"""Near-duplicate vectors by collision-counting projections.

Vectors are projected on many directions and sorted along each of them. Around each vector
lies a window of the others whose projection is close to its own. Two vectors that share many
windows are compared by their cosine.

Far from the middle of a projection few vectors lie, so a window there holds close vectors and
little else. Each vector therefore looks only at the projections where it lies furthest out.
The directions are the sums of two random sets: for twice the work they give the square of
their number, and that number grows with the table, so windows stay small. How many windows
close vectors share is measured on random pairs exactly at the least cosine.

A pair is checked in the first window that it shares, so pairs are never written or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.components import connected_components
from dispatchlake.llm.staging import staged

MIN_COSINE = 0.95
# Share of the pairs exactly at the least cosine that must pass the count of shared windows.
RECALL = 0.98
# Projections in which one vector is looked up; the first that reaches the recall is taken.
LOOKUPS = (8, 12, 16, 24, 32, 48, 64)
# Vectors on the outer end of one projection, on average.
END_ROWS = 16
# Ends with more vectors than this are compared in parts of about this size.
PART_ROWS = 2_000
# Half the width of a window, in multiples of the spread of two vectors at the least cosine.
HALF_WINDOW = 2.0
SEED = 29
# Pairs and projected numbers that a task holds at a time.
PAIR_BLOCK, NUMBER_BLOCK = 100_000, 4_000_000


@dataclass(frozen=True)
class Projections:
    """``2 * size`` signed directions in each of two sets. Every sum of one of each set is a
    projection; its number is made of theirs. ``lookups`` ends are kept for each vector, and
    two vectors are compared if they share ``required`` windows."""

    size: int
    lookups: int = LOOKUPS[0]
    required: int = 1
    half_window: float = 1.0

    def directions(self, dimensions: int) -> np.ndarray:
        """The two sets of directions. The places of a random unit vector have a spread of one."""
        drawn = np.random.default_rng(SEED).standard_normal((2, dimensions, self.size), dtype=np.float32)
        return drawn / np.linalg.norm(drawn, axis=1, keepdims=True) * np.float32(sqrt(dimensions))

    def ends(self, vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector the projections in which it lies furthest out, and where it lies."""
        sides = []
        for one_set in directions:
            half = vectors @ one_set
            along = np.concatenate([half, -half], axis=1)
            top = np.argpartition(-along, min(self.lookups, along.shape[1] - 1), axis=1)[:, : self.lookups]
            sides.append((top, np.take_along_axis(along, top, 1)))
        (a, at_a), (b, at_b) = sides
        number = (a[:, :, None] * (2 * self.size) + b[:, None, :]).reshape(len(vectors), -1)
        at = ((at_a[:, :, None] + at_b[:, None, :]) / sqrt(2)).reshape(len(vectors), -1)
        furthest = np.argpartition(-at, min(self.lookups, at.shape[1] - 1), axis=1)[:, : self.lookups]
        return np.take_along_axis(number, furthest, 1).astype(np.int32), np.take_along_axis(at, furthest, 1).astype(np.float32)

    def shared(self, ends: np.ndarray, at: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of rows the number of windows that they share, and the first projection of them."""
        met = (ends[i][:, :, None] == ends[j][:, None, :]) & (np.abs(at[i][:, :, None] - at[j][:, None, :]) <= self.half_window)
        met = met.any(axis=2)
        return met.sum(axis=1), np.where(met, ends[i], np.iinfo(np.int32).max).min(axis=1)


def calibrated(rows: int, dimensions: int, min_cosine: float, recall: float = RECALL, trials: int = 2_000) -> Projections:
    """Projections for ``rows`` vectors: the fewest lookups, and for them the largest number of
    shared windows, that ``recall`` of the random pairs at ``min_cosine`` reach."""
    rng = np.random.default_rng(SEED + 1)
    a, b = rng.standard_normal((2, trials, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    pairs = np.concatenate([a, min_cosine * a + sqrt(1 - min_cosine**2) * b]).astype(np.float32)
    first, second = np.arange(trials), np.arange(trials, 2 * trials)
    for lookups in LOOKUPS:
        # Numbers of projections stay within 32 bits.
        size = min(20_000, max(lookups, ceil(sqrt(rows * lookups / END_ROWS) / 2)))
        tried = Projections(size, lookups, half_window=HALF_WINDOW * sqrt(2 - 2 * min_cosine))
        counts, _ = tried.shared(*tried.ends(pairs, tried.directions(dimensions)), first, second)
        tried = replace(tried, required=max(1, int(np.sort(counts)[int(trials * (1 - recall))])))
        # One shared window says little: far vectors meet in one by chance.
        if tried.required > 1:
            break
    return tried


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _window_pairs(cell: pd.DataFrame, projections: Projections) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``cell`` that share enough windows, the first of them in this projection.

    ``cell`` is sorted by projection and place. Rows of different parts of a busy end have
    sides -1 and 1, and only pairs of two sides count; other rows have side 0.
    """
    end, at, side = cell["end"].to_numpy(), cell["at"].to_numpy(dtype=np.float64), cell["side"].to_numpy()
    ends, places = np.stack(cell["ends"].to_numpy()), np.stack(cell["places"].to_numpy())
    # One key that sorts like (projection, place): places of different projections lie far apart.
    key = np.unique(end, return_inverse=True)[1] * 1e4 + at
    last = np.searchsorted(key, key + projections.half_window, side="right")
    partners = last - np.arange(len(cell)) - 1
    for block in np.split(np.arange(len(cell)), np.flatnonzero(np.diff(np.cumsum(partners) // PAIR_BLOCK)) + 1):
        i = np.repeat(block, partners[block])
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(partners[block]) - partners[block], partners[block])
        apart = (side[i] == 0) | (side[i] != side[j])
        i, j = i[apart], j[apart]
        count, first = projections.shared(ends, places, i, j)
        passed = (count >= projections.required) & (first == end[i])
        yield i[passed], j[passed]


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row that it is linked with over the links (i, j)."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for side in (i, j):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _vector_ends(vectors: DataFrame, projections: Projections) -> DataFrame:
    """(node, ends, places) for each of ``vectors`` (node, embedding)."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn: dict[int, np.ndarray] = {}
        step = max(1, NUMBER_BLOCK // (4 * projections.size + projections.lookups**2))
        for batch in batches:
            for length, alike in batch.groupby(batch["embedding"].str.len()):
                if length not in drawn:
                    drawn[length] = projections.directions(length)
                for start in range(0, len(alike), step):
                    part = alike.iloc[start : start + step]
                    ends, places = projections.ends(_unit(part["embedding"]).astype(np.float32), drawn[length])
                    yield pd.DataFrame({"node": part["node"].to_numpy(), "ends": list(ends), "places": list(places)})

    return vectors.select("node", "embedding").mapInPandas(project, "node bigint, ends array<int>, places array<float>")


def _cells(ends: DataFrame, rows: int, lookups: int) -> DataFrame:
    """One row per vector and projection, in cells of bounded size: cell, end, at, side, node, ends, places.

    Many ends share a cell. An end with many vectors is cut into parts, and each two of them
    meet in a cell of their own.
    """
    looked_up = ends.select("node", "dimensions", "ends", "places", F.explode(F.arrays_zip("ends", "places")).alias("e")).select(
        "node", "dimensions", "ends", "places", F.col("e.ends").alias("end"), F.col("e.places").alias("at")
    )
    busy = staged(looked_up.groupBy("dimensions", "end").count().filter(F.col("count") > PART_ROWS), "busy-ends")
    spread = looked_up.join(busy, ["dimensions", "end"], "left")
    parts = F.coalesce(F.ceil(F.col("count") / PART_ROWS), F.lit(1))
    own = F.pmod(F.xxhash64("node"), parts)
    met = spread.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    shared_cell = F.pmod(F.xxhash64("dimensions", "end"), F.lit(1 + rows * lookups // (4 * PART_ROWS)))
    cell = F.when(F.col("count").isNull(), shared_cell).otherwise(F.xxhash64("dimensions", "end", F.least("own", "other"), F.greatest("own", "other")))
    return met.select(F.struct("dimensions", cell.alias("number")).alias("cell"), "end", "at", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "node", "ends", "places")


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between distinct ``vectors`` (node, embedding, copies): (node, linked, root) rows.

    The sum of ``linked`` over a node's rows is the number of copies of other vectors whose
    cosine with it reaches ``min_cosine``. Each ``root`` is a node that it is connected with;
    together they connect all linked nodes. Vectors of different lengths are never linked.
    """
    size = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    projections = calibrated(size[0], size[1] or 1, min_cosine)
    lengths = vectors.select("node", F.size("embedding").alias("dimensions"))
    ends = staged(_vector_ends(vectors, projections).join(lengths, "node"), "vector-ends")
    cells = _cells(ends, size[0], projections.lookups)
    order = ["end", "at", "node"]

    def find(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(order, ignore_index=True)
        met = np.zeros(len(cell), dtype=bool)
        for i, j in _window_pairs(cell, projections):
            met[i] = met[j] = True
        return cell[met]

    # Most vectors have no partner. Only those that do are fetched for the comparison.
    candidates = staged(cells.groupBy("cell").applyInPandas(find, cells.schema), "vector-candidates")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(order, ignore_index=True)
        unit, copies = _unit(cell["embedding"]), cell["copies"].to_numpy()
        linked, links = np.zeros(len(cell), dtype=np.int64), []
        for i, j in _window_pairs(cell, projections):
            close = np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
            i, j = i[close], j[close]
            np.add.at(linked, i, copies[j])
            np.add.at(linked, j, copies[i])
            links.append((i, j))
        nodes = cell["node"].to_numpy()
        # A vector has a row for each projection, so links are followed between vectors, not rows.
        names, number = np.unique(nodes, return_inverse=True)
        i, j = (number[np.concatenate(side)] for side in zip(*links))
        found = pd.DataFrame({"node": nodes, "linked": linked, "root": names[_roots(len(names), i, j)][number]})
        return found[found["linked"] > 0].groupby(["node", "root"], as_index=False).sum()[["node", "linked", "root"]]

    fetched = candidates.join(vectors.select("node", "embedding", "copies"), "node")
    return staged(fetched.groupBy("cell").applyInPandas(compare, "node bigint, linked bigint, root bigint"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other rows whose cosine with this one reaches ``min_cosine``, among
    the pairs found; about ``RECALL`` of the pairs just above it are found, and nearly all of
    the closer ones. ``component_id`` is the smallest vec_id that can be reached over links;
    ``kept`` marks the row of that id. Equal vectors are linked.

    Vectors that are null, empty or zero, or hold null or non-finite numbers, link with nothing,
    and neither do vectors of different lengths. Repeated rows are separate vectors. A null vec_id gets its
    group's id, which is null only if the whole group has none. Other columns are ignored.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~unusable & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Two hashes of the numbers name a vector; equal ones fold into one row before any comparison.
    key = F.when(usable, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(SEED), "embedding").alias("b")))
    rows = staged(vectors.select("vec_id", key.alias("key"), F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    folded = rows.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = staged(folded.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    links = vector_links(distinct, min_cosine)
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    grouped = (
        distinct.select("key", "first_id", "copies", "node")
        .join(linked, "node", "left")
        .join(roots, "node", "left")
        .select("key", "first_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    )
    grouped = staged(grouped, "vector-groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(grouped.join(smallest, "root").select("key", "n_links", "component_id"), "vector-components")
    found = rows.select("vec_id", "key").join(named, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
