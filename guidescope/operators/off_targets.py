"""Places in the genome that a guide nearly matches.

A guide may act where the genome differs from it in a few letters.  A stretch with at most
``m`` differences leaves two of ``m + 2`` pieces of the guide untouched.  So the letters of
every two pieces are looked up in a sorted index of the guides, and only what is found there
is compared letter by letter.  Letters are packed into two bits each, so that a comparison is
a few operations on whole numbers.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.operators.genome import extended_chunks, guide_patterns
from guidescope.operators.intervals import overlap_join

# Longest guide that fits into one packed number.
LONGEST = 32
# Strand patterns (about 100 bytes each) that a task holds and indexes at once.
PATTERN_BLOCK = 200_000
SITE_SCHEMA = "guide string, chrom string, start bigint, end bigint, strand string, mismatches int"
_CODES = np.full(256, 4, dtype=np.uint8)
_CODES[np.frombuffer(b"ACGT", dtype=np.uint8)] = range(4)
_LOW_BITS = np.uint64(0x5555555555555555)


def packed(letters: np.ndarray, length: int) -> np.ndarray:
    """Every window of ``length`` two-bit letters as one number, the first letter in the highest bits."""
    n = len(letters) - length + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(length if n > 0 else 0):
        out = out << np.uint64(2) | letters[k : k + n]
    return out


class GuideIndex:
    """Guides of one length, indexed by the letters of every two of their pieces."""

    def __init__(self, patterns: list[str], length: int, mismatches: int):
        letters = _CODES[np.frombuffer("".join(patterns).encode(), dtype=np.uint8)].reshape(-1, length).astype(np.uint64)
        self.length, self.mismatches = length, mismatches
        self.codes = reduce(lambda code, column: code << np.uint64(2) | column, letters.T, np.zeros(len(patterns), dtype=np.uint64))
        cuts = [length * k // (mismatches + 2) for k in range(mismatches + 3)]
        pieces = [sum(3 << 2 * (length - 1 - at) for at in range(a, b)) for a, b in zip(cuts, cuts[1:])]
        self.tables = []
        for a, b in combinations(pieces, 2):
            mask = np.uint64(a | b)
            order = np.argsort(self.codes & mask, kind="stable")
            self.tables.append((mask, order, (self.codes & mask)[order]))

    def sites(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, pattern, mismatches) of all near matches in a stretch of letters; unknown ones are 4."""
        unknown = packed((letters > 3).astype(np.uint64), self.length)
        windows = packed(np.where(letters > 3, 0, letters).astype(np.uint64), self.length)
        found = []
        for mask, order, keys in self.tables:
            own = windows & mask
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
            n = high - low
            start = np.repeat(np.arange(len(own)), n)
            pattern = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
            differs = windows[start] ^ self.codes[pattern]
            count = np.bitwise_count((differs | differs >> np.uint64(1)) & _LOW_BITS | unknown[start])
            near = count <= self.mismatches
            found.append(np.stack([start[near], pattern[near], count[near]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def near_sites(guides: DataFrame, genome: DataFrame, mismatches: int = 3, block: int = PATTERN_BLOCK) -> DataFrame:
    """(guide, chrom, start, end, strand, mismatches): every stretch that differs from a guide in few letters.

    Both strands are searched; the strand with fewer differences is reported, '+' if both
    have equally many.  Letters other than A, C, G and T differ from every letter.  The guides
    are sent to the tasks a block at a time; the genome's chunks are scanned in parallel.
    """
    spark = guides.sparkSession
    patterns = guide_patterns(guides)
    n, longest = patterns.agg(F.count("*"), F.max(F.length("pattern"))).first()
    if not n:
        return spark.createDataFrame([], SITE_SCHEMA)
    if longest > LONGEST:
        raise ValueError(f"guides of over {LONGEST} bases are not supported, got {longest}")
    chunks = extended_chunks(genome, longest - 1).repartition(max(spark.sparkContext.defaultParallelism * 2, 1), "chrom", "offset")
    n_blocks = -(-n // block)
    parts = [_block_sites(chunks, patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(n_blocks)) == k), mismatches) for k in range(n_blocks)]
    best = reduce(DataFrame.union, parts).groupBy("guide", "chrom", "start", "end").agg(F.min(F.struct("mismatches", "strand")).alias("best"))
    return best.select("guide", "chrom", "start", "end", "best.strand", "best.mismatches")


def _block_sites(chunks: DataFrame, patterns: DataFrame, mismatches: int) -> DataFrame:
    # A block of the guide library: bounded by PATTERN_BLOCK.
    rows = patterns.toPandas()
    shared = chunks.sparkSession.sparkContext.broadcast([group.reset_index(drop=True) for _, group in rows.groupby(rows["pattern"].str.len())])

    def scan(batches):
        indexes = [(group, GuideIndex(group["pattern"].tolist(), len(group["pattern"][0]), mismatches)) for group in shared.value]
        for batch in batches:
            for chrom, offset, size, text in zip(batch["chrom"], batch["offset"], batch["chunk_len"], batch["ext"]):
                letters = _CODES[np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8)]
                for group, index in indexes:
                    start, pattern, count = index.sites(letters[: size + index.length - 1])
                    at = group.iloc[pattern]
                    yield pd.DataFrame({
                        "guide": at["guide"].to_numpy(), "chrom": chrom, "start": start + offset, "end": start + offset + index.length,
                        "strand": at["strand"].to_numpy(), "mismatches": count.astype(np.int32),
                    })

    return chunks.mapInPandas(scan, SITE_SCHEMA)


def with_genes(sites: DataFrame, features: DataFrame) -> DataFrame:
    """``sites`` with ``gene_ids``: the distinct genes of the annotation rows that overlap each one, in ascending order."""
    genes = features.where("gene_id is not null and lo is not null and hi is not null").select("chrom", "lo", "hi", "gene_id").distinct()
    key = ["guide", "chrom", "start"]
    hit = overlap_join(sites.select(*key, "end"), genes).groupBy(*key).agg(F.array_sort(F.collect_set("gene_id")).alias("gene_ids"))
    return sites.join(hit, key, "left").withColumn("gene_ids", F.coalesce("gene_ids", F.array().cast("array<string>")))
