"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint of its word shingles. A family of bit masks covers
every choice of up to ``max_bits`` positions: for any two fingerprints that close, some
mask hides all their differences, so they share a bucket in that mask's table.

Inside a bucket no pairs are compared. Two fingerprints are within ``max_bits`` of each
other exactly when some third value lies half-way between them, so each member of a shared
bucket is listed under all values half that distance away, and members listed together are
linked. The list of one value is bounded by the number of bit patterns, whatever the size
of the bucket, and no pair is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlake.llm.components import connected_components
from dispatchlake.llm.staging import staged

BITS = 64
# Shingle hashes are expanded to bits this many at a time, which bounds memory on long texts.
HASH_BLOCK = 65_536


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as an unsigned integer: a bit is set if over half the shingles' hashes
    have it. Zero for a text without words."""
    # On bytes, lower() and split() know ASCII letters and white space only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        block = hashes[start : start + HASH_BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which, for any ``max_bits`` bit positions, at least one is clear at all of them.

    Every bit position carries a non-zero vector of ``max_bits + 1`` bits. The mask of a
    vector v keeps the positions whose vector has an odd number of ones in common with v.
    ``max_bits`` equations in one more unknown always have a non-zero solution v.
    """
    vectors = 2 ** (max_bits + 1)
    carried = [1 + i % (vectors - 1) for i in range(BITS)]
    return [sum(1 << i for i, c in enumerate(carried) if (c & v).bit_count() % 2) for v in range(1, vectors)]


def _flips(mask: int, weight: int) -> list[int]:
    """Bit patterns of up to ``weight`` ones outside the mask."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [sum(1 << i for i in chosen) for n in range(weight + 1) for chosen in combinations(free, n)]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most ``max_bits`` apart."""
    masks = covering_masks(max_bits)
    keyed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "bucket"))
    shared = keyed.groupBy("mask", "bucket").agg(F.min("fp").alias("first"), F.max("fp").alias("last")).filter("first <> last")
    members = keyed.join(staged(shared.select("mask", "bucket"), "buckets"), ["mask", "bucket"], "left_semi")
    near, far = max_bits // 2, (max_bits + 1) // 2
    patterns = [(i, _signed(f), f.bit_count() <= near) for i, m in enumerate(masks) for f in _flips(m, far)]
    # One row per mask and pattern: a fixed number for a given distance.
    flips = prints.sparkSession.createDataFrame(patterns, "mask int, flip bigint, near boolean")
    listed = members.join(F.broadcast(flips), "mask").select("fp", "near", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    met = listed.groupBy("middle").agg(F.collect_set("fp").alias("all"), F.min(F.when(F.col("near"), F.col("fp"))).alias("b"))
    return met.filter(F.col("b").isNotNull() & (F.size("all") > 1)).select(F.explode("all").alias("a"), "b").filter("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links between
    fingerprints at most ``max_bits`` bits apart. Null, empty and blank texts have the
    fingerprint zero and are linked like any others. Repeated rows are returned as often as
    they come. A null doc_id gets its group's id; it is null only if the whole group has
    none. Other columns are ignored.
    """

    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    fingerprint = F.pandas_udf(of_texts, T.LongType())
    prints = staged(docs.select("doc_id", fingerprint("text").alias("fp")), "fingerprints")
    # Exact and same-fingerprint copies fold into one row here, before any linking.
    groups = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups, max_bits))
    rooted = groups.join(roots, groups.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    named = staged(rooted.join(smallest, "root").select("fp", "component_id"), "fingerprint-components")
    hexadecimal = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(named, "fp").select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest id.

    Rows that share an id are told apart by their texts, so each group leaves exactly one row.
    A row without an id stays only if its whole group has none. The columns are those of ``docs``.
    """
    # Rows with an id sort before those without.
    key = {"unnamed": F.col("doc_id").isNull(), "number": F.coalesce("doc_id", F.lit(0)), "text_hash": F.xxhash64("text")}
    name = F.struct(*(value.alias(part) for part, value in key.items()))
    groups = near_duplicate_groups(docs.select(name.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = staged(groups.filter("doc_id = component_id").select("doc_id.*").distinct(), "kept-documents")
    # Repeated rows fold into one in each task before the shuffle, however many there are. The
    # join has the same key, in plain columns, so the texts are shuffled once.
    packed = docs.select(*(value.alias(part) for part, value in key.items()), F.struct(*docs.columns).alias("row"))
    return packed.dropDuplicates(list(key)).join(kept, list(key)).select("row.*")
