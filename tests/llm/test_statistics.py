"""Operators whose results a few lines of plain Python can state, over odd and real texts."""

import hashlib
import re

import pytest
import xxhash

from dispatchlake.llm.licenses import PHRASES, scan_licences
from dispatchlake.llm.secrets import mask_secrets, secret_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = WORD.findall(text.translate(ASCII_LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_secrets(text):
    spans = []
    for rank, (kind, pattern, group, least) in enumerate(
        [
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20),
            ("hex", r"[0-9a-f]+", 0, 24),
        ]
    ):
        spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    spans.sort()
    listed = ",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)
    counts = [sum(s[3] == k for s in spans) for k in ("assign", "access", "hex")]
    return (*counts, hashlib.sha256(listed.encode()).hexdigest())


def plain_statistics(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = {w: windows.count(w) if len(windows) < 3000 else 0 for w in set(windows)}
    if len(windows) >= 3000:
        for w in windows:
            counts[w] += 1
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def plain_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER))
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_of_one_and_two_words(spark):
    docs = spark.createDataFrame([(1, "Public domain, or the Unlicense."), (2, "public")], "doc_id bigint, text string")
    found = scan_licences(docs, {"public domain": "pd", "unlicense": "unlicense"}, {}).collect()
    assert sorted((r.doc_id, r.n_base, r.first_word, r.last_word, r.labels) for r in found) == [(1, 2, 0, 4, "pd,unlicense"), (2, 0, None, None, "")]


def test_a_value_of_many_owners_is_a_copied_example(spark):
    # Invented tokens: one in every source, one in a single source.
    shared, own = "Qx7Lm2Zp9Rt4Vw8Kd1Ns", "Hj5Gf3Ds6Aq1We9Rt2Yu"
    rows = [(i, f"use {shared} here", f"s{i}") for i in range(4)] + [(9, f"use {own} here", "s0")]
    found = {r.doc_id: r for r in secret_report(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert found[0].spans == "" and found[0].n_copied == 1
    assert found[9].spans == "token:4:24" and found[9].n_live == 1


def test_a_key_in_few_sources_or_one_document_is_live(spark):
    # Invented tokens: one in two sources, one in many documents of one source, one in a document
    # that many sources hold, and one whose first digit and capital come late.
    two, often, mirrored, late = "Qx7Lm2Zp9Rt4Vw8Kd1Ns", "Hj5Gf3Ds6Aq1We9Rt2Yu", "Bn4Vc8Xz2Lk6Jh1Gf9Ds", "q" * 90 + "7K"
    rows = [(i, f"use {two} here", f"s{i}") for i in range(2)] + [(10 + i, f"use {often} here", "s0") for i in range(9)]
    rows += [(30, f"use {mirrored} here", f"s{i}") for i in range(9)] + [(40, f"use {late} here", "s1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert {r.text for r in mask_secrets(docs).collect()} == {"use [secret] here"}
