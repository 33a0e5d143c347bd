"""Distributed arrival-order operators against brute force on made-up rows."""

import datetime as dt
import random

from dispatchlake.operators.linking import chain_groups
from dispatchlake.operators.ordering import with_file_line_sequence, with_global_sequence, with_running_max_before


def test_global_sequence_matches_sorted_positions(spark):
    rng = random.Random(3)
    rows = [(f"f{rng.randint(0, 5)}", rng.randint(1, 400)) for _ in range(3000)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "feed_file string, line_no bigint").repartition(7)
    got = {(r.feed_file, r.line_no): r.seq for r in with_global_sequence(df, ["feed_file", "line_no"], partitions=5).collect()}
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == expected


def test_file_line_sequence_dense_and_gapped(spark):
    dense = [(f, n) for f, size in [("b", 5), ("a", 3), ("c", 4)] for n in range(1, size + 1)]
    got = {(r.feed_file, r.line_no): r.seq for r in with_file_line_sequence(spark.createDataFrame(dense, "feed_file string, line_no bigint")).collect()}
    assert got == {key: i + 1 for i, key in enumerate(sorted(dense))}
    gapped = dense + [("a", 9)]
    got = {(r.feed_file, r.line_no): r.seq for r in with_file_line_sequence(spark.createDataFrame(gapped, "feed_file string, line_no bigint")).collect()}
    assert got == {key: i + 1 for i, key in enumerate(sorted(gapped))}


def test_running_max_before_across_blocks(spark):
    rng = random.Random(5)
    rows = []
    for f in ["a", "b", "c"]:
        for n in range(1, 60):
            v = rng.choice([None, rng.randint(0, 1000)])
            rows.append((f, n, v))
    df = spark.createDataFrame(rows, "feed_file string, line_no bigint, v int").repartition(4)
    got = {(r.feed_file, r.line_no): r.max_before for r in with_running_max_before(df, "v", block_lines=7).collect()}
    best = None
    for f, n, v in sorted(rows):
        assert got[(f, n)] == best
        if v is not None:
            best = v if best is None else max(best, v)


def _brute_chains(calls, gap):
    by_key = {}
    for key, ident, t in calls:
        by_key.setdefault(key, []).append((t, ident))
    out = {}
    for key, items in by_key.items():
        items.sort()
        group = [items[0]]
        groups = [group]
        for prev, cur in zip(items, items[1:]):
            if (cur[0] - prev[0]).total_seconds() > gap:
                group = [cur]
                groups.append(group)
            else:
                group.append(cur)
        for g in groups:
            for _, ident in g:
                out[ident] = (min(i for _, i in g), len(g))
    return out


def test_chain_groups_match_brute_force_with_small_buckets(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    calls = []
    for i in range(1500):
        key = "hot" if i % 3 else f"addr{rng.randint(0, 20)}"
        t = base + dt.timedelta(seconds=rng.randint(0, 3 * 86400))
        calls.append((key, f"I{i:05d}", t))
    # A chain crossing several small buckets, with gaps of exactly the limit.
    for j in range(12):
        calls.append(("edge", f"E{j:03d}", base + dt.timedelta(seconds=600 * j)))
    df = spark.createDataFrame(calls, "address string, incident_id string, call_time timestamp").repartition(6)
    got = {r.incident_id: (r.group_id, r.group_size) for r in chain_groups(df, gap_seconds=600, bucket_seconds=900).collect()}
    assert got == _brute_chains(calls, 600)
    assert got["E000"] == ("E000", 12)
