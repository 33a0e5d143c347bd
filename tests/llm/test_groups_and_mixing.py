"""Linking, connected components, mixing and benchmark search on small rows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from dispatchlake.llm.components import connected_components
from dispatchlake.llm.decontamination import PassageFinder, benchmark_passages, best_match, drop_contaminated, short_items
from dispatchlake.llm.mixing import mix_counts, mix_targets, mixed_blocks, permuted, shard_draws
from dispatchlake.llm.simhash import covering_masks, drop_near_duplicates, fingerprint_links


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_some_mask_is_clear_at_any_positions(max_bits):
    masks = covering_masks(max_bits)
    assert all(any(not any(m >> i & 1 for i in at) for m in masks) for at in combinations(range(64), max_bits))


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, max_bits):
    rng = random.Random(5)
    prints = {0, -1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
            prints.add(base - (1 << 64) if base >> 63 else base)
    close = {(a, b) for a, b in combinations(sorted(prints), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}

    def parts(edges):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        return root

    edges = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), max_bits)
    assert parts([tuple(r) for r in edges.collect()]) == parts(close)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (300, 200), (200, 300)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)} | {300: 200}
    assert connected_components(edges.filter("false")).count() == 0


def test_rows_that_share_an_id_are_told_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abc"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (2, texts[1]), (3, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, text_hash int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(texts[0], 1), (texts[1], 2), (texts[2], None)]


def test_targets_stop_at_twice_the_size():
    assert mix_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mix_targets([10, 0, 1000], [3, 1, 2], 1.5, 2) == pytest.approx([20, 0, 1495])
    assert mix_targets([], [1], 1.5, 2) == []


def test_permutation_and_draws_are_complete():
    for n in (1, 2, 3, 17, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, 9))) == list(range(n))
    rows = shard_draws([500, 0, 77], 100, 3)
    assert sum(r[4] for r in rows if r[1] == 0) == 500 and sum(r[4] for r in rows if r[1] == 2) == 77
    assert all(sum(r[4] for r in rows if r[0] == s) == 100 for s in range(5))
    # Any shards can be drawn alone, and each source's slots follow each other over the shards.
    assert sorted(r for s in range(6) for r in shard_draws([500, 0, 77], 100, 3, s, s)) == sorted(rows)
    assert sorted(i for r in rows if r[1] == 2 for i in range(r[3], r[3] + r[4])) == list(range(77))
    many = shard_draws([3 * 10**10, 10**10], 10**10, 3)
    assert [sum(r[4] for r in many if r[1] == i) for i in (0, 1)] == [3 * 10**10, 10**10]


def test_texts_of_the_mix_hold_what_is_counted(spark):
    """Every word names its document, so the mixed texts can be counted word by word."""
    rows = [(d, f"s{d % 3}" if d % 5 else None, " ".join(f"{d}_{k}\u00a0" for k in range(d * 37 % 900))) for d in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    found = {}
    for r in mixed_blocks(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        assert len(words) == r.words and all(w.endswith("\u00a0") for w in words)
        for w in words:
            found[int(w.split("_")[0])] = found.get(int(w.split("_")[0]), 0) + 1
    assert {r.doc_id: r.taken for r in mix_counts(docs).collect() if r.taken} == found


def plain_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(words, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(3)
    for _ in range(300):
        item, words = ([rng.choice("abcd") for _ in range(rng.randint(1, n))] for n in (90, 40))
        assert best_match(item, words)[0] == plain_distance(item, words)


def test_an_item_that_repeats_its_own_words_is_found():
    again = "the same four words"
    item = f"{again} {' '.join(f'w{i}' for i in range(12))} {again}".split()
    # One edit in each piece but the last, whose words also stand at the item's start.
    edited = ["x" if i in (0, 5, 9, 13) else w for i, w in enumerate(item)]
    for words in item, edited:
        text = " ".join(["before"] * 9 + words + ["after"] * 9)
        assert [hit[0] for hit in PassageFinder([(1, " ".join(item))]).find(text)] == [1]


def test_items_that_share_an_id_or_have_none_are_found(spark):
    texts = [" ".join(f"{name}{i}" for i in range(15)) for name in "abc"]
    docs = spark.createDataFrame([*enumerate(texts), (3, "something else")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(0, texts[0]), (0, texts[1]), (None, texts[2])], "item_id bigint, text string").coalesce(1)
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()} == {(0, 0), (1, 0), (2, None)}
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [3]


def test_short_items_are_listed_and_delete_nothing(spark):
    docs = spark.createDataFrame([(1, "well yes the answer is no"), (2, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "yes"), (2, "The answer is"), (3, None), (4, "one two three four five six seven eight")], "item_id bigint, text string")
    assert drop_contaminated(docs, benchmark).count() == 2 and benchmark_passages(docs, benchmark).count() == 0
    assert {(r.item_id, r.n_words) for r in short_items(benchmark).collect()} == {(1, 1), (2, 3), (3, 0)}


def test_search_equals_comparing_all_passages():
    rng = random.Random(11)
    draw = lambda n: [rng.choice("abcdefg") for _ in range(n)]
    items = [draw(rng.randint(8, 16)) for _ in range(12)]
    finder, hits = PassageFinder([(i, " ".join(w)) for i, w in enumerate(items)]), 0
    for _ in range(400):
        part = list(rng.choice(items))
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(part))
            part[at : at + rng.randint(0, 1)] = draw(rng.randint(0, 1))
        words = draw(rng.randint(0, 20)) + part + draw(rng.randint(0, 20))
        expected = {(i, d) for i, item in enumerate(items) if (d := plain_distance(item, words)) <= int(len(item) * 0.2 + 1e-9)}
        assert {hit[:2] for hit in finder.find(" ".join(words))} == expected
        hits += len(expected)
    assert hits > 100
