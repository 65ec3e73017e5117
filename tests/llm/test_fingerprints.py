"""Fingerprint groups against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from guidescope.llm import fingerprints
from guidescope.session import local_session


@pytest.fixture(scope="module")
def spark():
    return local_session(cores=4, shuffle_partitions=4)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(texts):
    marks = {key: plain_fingerprint(text) for key, text in texts.items()}
    group = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if (marks[a] ^ marks[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if own == high else own for key, own in group.items()}
    return {key: (f"{marks[key]:016x}", group[key]) for key in texts}


@pytest.mark.parametrize("block", [4096, 2])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    r = random.Random(3)
    base = [f"w{r.randint(0, 500)}" for _ in range(400)]
    texts = {k: " ".join(f"w{r.randint(0, 40)}" for _ in range(r.randint(1, 12))) for k in range(50)}
    texts |= {100 + k: " ".join([*base[:k], "Other", *base[k + 1 :]]) for k in range(40)}
    texts |= {200: None, 201: "", 202: " \t\n", 203: "É É", 204: "É É", 205: "  a  B\x0bc ", 206: "a b C", 207: "x y z " * 50_000}
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in texts.items()], "doc_id long, text string, mark string, bits int")
    got = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in fingerprints.fingerprint_groups(docs).collect()}
    assert got == plain_groups(texts)
    assert len({got[100 + k][0] for k in range(40)}) > 3 and got[200] == got[202]


def test_halves_find_every_near_fingerprint(spark):
    r = random.Random(8)
    marks = [r.getrandbits(64) for _ in range(30)]
    near = [(m, m ^ sum(1 << bit for bit in r.sample(range(64), r.randint(1, 5)))) for m in marks]
    signed = [(m - (1 << 64) if m >> 63 else m,) for pair in near for m in pair]
    groups = fingerprints.compared_groups(fingerprints.meeting_marks(spark.createDataFrame(signed, "mark long")))
    links = {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in fingerprints.near_marks(groups).collect()}
    assert links == {frozenset(pair) for pair in near if (pair[0] ^ pair[1]).bit_count() <= 3}


def test_empty_tables_and_repeated_keys(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "q r s t")], "doc_id long, text string")
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0
    assert sorted((row["doc_id"] or 0, row["component_id"] or 0) for row in fingerprints.fingerprint_groups(docs).collect()) == [(0, 0), (1, 1), (1, 1)]
