"""Near matches of guides against a letter-by-letter search of a small made-up genome, and against the exact search."""

from __future__ import annotations

import os
import random

import pytest
from conftest import assert_same_rows

from guidescope.operators.off_targets import near_sites, with_genes
from guidescope.plans import jobs

OTHER = dict(zip("ACGT", "TGCA"))


def plain_sites(guides, genome, most):
    out = {}
    for chrom, text in genome.items():
        for guide in guides:
            for start in range(len(text) - len(guide) + 1):
                window = text[start : start + len(guide)].upper()
                strands = {"+": guide, "-": "".join(OTHER[c] for c in reversed(guide))}
                count, strand = min((sum(a != b for a, b in zip(window, own)), name) for name, own in strands.items())
                if count <= most:
                    out[guide, chrom, start] = (start + len(guide), strand, count)
    return out


@pytest.mark.parametrize("most,block", [(0, 100), (2, 100), (3, 5)])
def test_near_sites_equal_a_plain_search(spark, most, block):
    r = random.Random(9)
    genome = {name: "".join(r.choice("ACGTacgtN" if r.random() < 0.1 else "ACGT") for _ in range(1500)) for name in ("chr1", "chr2")}
    guides = ["ACGT" * 5, "A" * 19]
    for length in (19, 20, 21, 12) * 5:
        at = r.randrange(1400)
        guide = [c if c in OTHER else "A" for c in genome["chr1"][at : at + length].upper()]
        for k in r.sample(range(length), r.randint(0, 4)):
            guide[k] = r.choice("ACGT")
        guides.append("".join(guide if r.random() < 0.5 else [OTHER[c] for c in reversed(guide)]))
    chunks = [(name, at, text[at : at + 400]) for name, text in genome.items() for at in range(0, len(text), 400)]
    found = near_sites(
        spark.createDataFrame([(g,) for g in set(guides)], "guide string"), spark.createDataFrame(chunks, "chrom string, offset long, seq string"), most, block
    ).collect()
    want = plain_sites(set(guides), genome, most)
    assert len(found) == len(want) > 0
    assert {(x["guide"], x["chrom"], x["start"]): (x["end"], x["strand"], x["mismatches"]) for x in found} == want


def test_genes_at_sites(spark):
    sites = spark.createDataFrame([("g", "chr1", 10, 30), ("g", "chr1", 100, 120)], "guide string, chrom string, start long, end long")
    rows = [("chr1", 5, 11, "B"), ("chr1", 29, 40, "A"), ("chr1", 29, 35, "A"), ("chr1", 30, 40, "C"), ("chr1", None, 40, "D"), ("chr2", 5, 40, "E"), ("chr1", 5, 40, None)]
    got = with_genes(sites, spark.createDataFrame(rows, "chrom string, lo long, hi long, gene_id string"))
    assert {r["start"]: r["gene_ids"] for r in got.collect()} == {10: ["A", "B"], 100: []}


def test_sites_without_differences_are_the_exact_hits(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    columns = ["guide", "chrom", "start", "end", "strand"]
    got = jobs.guide_off_targets(spark, folder).where("mismatches = 0").select(*columns)
    want = jobs.locate_guides(spark, folder).select(*columns)
    assert want.count() > 0
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
