"""Exact guide location in a chunked reference genome.

The genome arrives as consecutive chunks per chromosome.  Each chunk is
extended with the first bases of the next one so that hits across a border are
seen.  The chunks are then scanned in parallel against the broadcast guide
patterns; a scan emits only its hits, so nothing proportional to the genome
is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.functions.columns import reverse_complement

VALID_GUIDE = r"^[ACGT]+$"
# Strand patterns sent to every task at once (about 60 bytes each); larger libraries are scanned in turns.
PATTERN_BLOCK = 2_000_000
# Bases that fit into one packed integer; longer guides are found by these and then compared in full.
PACKED_BASES = 32


def distinct_guides(calls: DataFrame) -> DataFrame:
    """Distinct guide sequences made only of A, C, G and T (so never 'unprocessed')."""
    return calls.select(F.col("barcode").alias("guide")).where(F.col("guide").rlike(VALID_GUIDE)).distinct()


def guide_patterns(guides: DataFrame) -> DataFrame:
    """Both strands of every guide: (guide, pattern, strand).

    A palindrome equals its reverse complement, so it keeps only its '+' row.
    """
    fwd = guides.select("guide", F.col("guide").alias("pattern"), F.lit("+").alias("strand"))
    rev = guides.select("guide", reverse_complement(F.col("guide")).alias("pattern"), F.lit("-").alias("strand"))
    return fwd.unionByName(rev.where(F.col("pattern") != F.col("guide")))


def extended_chunks(genome: DataFrame, overhang: int) -> DataFrame:
    """Chunks in upper case, each followed by ``overhang`` bases of the next chunk."""
    chunks = genome.select("chrom", "offset", F.upper("seq").alias("seq"))
    nxt = chunks.select(
        F.col("chrom").alias("next_chrom"),
        F.col("offset").alias("next_offset"),
        F.substring("seq", 1, overhang).alias("tail"),
    )
    joined = chunks.join(
        nxt,
        (F.col("chrom") == F.col("next_chrom"))
        & (F.col("next_offset") == F.col("offset") + F.length(F.col("seq"))),
        "left",
    )
    return joined.select(
        "chrom", "offset", F.length("seq").alias("chunk_len"),
        F.concat(F.col("seq"), F.coalesce(F.col("tail"), F.lit(""))).alias("ext"),
    )


HIT_SCHEMA = "guide string, chrom string, start bigint, end bigint, strand string"

# 2-bit codes of the four bases; every other letter (N) gets 4 and matches nothing.
_BASE_CODES = {"A": 0, "C": 1, "G": 2, "T": 3}


def _pack(seq: str) -> int:
    code = 0
    for base in seq:
        code = (code << 2) | _BASE_CODES[base]
    return code


def _scan_chunks(batches, table: dict[int, dict[int, list[tuple[str, str, str]]]]):
    """Yield the exact hits of the pattern table in each extended chunk.

    ``table`` maps a pattern length to {packed first bases: [(guide, strand, pattern), ...]}.
    Every window of each length is packed into one integer with NumPy and
    looked up in the sorted pattern codes; a window holding a non-ACGT letter
    is masked out.
    """
    import numpy as np
    import pandas as pd

    lut = np.full(256, 4, dtype=np.uint8)
    for base, code in _BASE_CODES.items():
        lut[ord(base)] = code
    sorted_codes = {length: np.array(sorted(codes), dtype=np.uint64) for length, codes in table.items()}
    for batch in batches:
        out = {"guide": [], "chrom": [], "start": [], "end": [], "strand": []}
        for chrom, offset, chunk_len, ext in zip(batch["chrom"], batch["offset"], batch["chunk_len"], batch["ext"]):
            letters = lut[np.frombuffer(ext.encode("ascii"), dtype=np.uint8)]
            bad = np.concatenate(([0], np.cumsum(letters > 3)))
            vals = letters.astype(np.uint64)
            for length, codes in sorted_codes.items():
                n_win = min(int(chunk_len), len(letters) - length + 1)
                if n_win <= 0:
                    continue
                packed = np.zeros(n_win, dtype=np.uint64)
                for i in range(min(length, PACKED_BASES)):
                    packed = (packed << np.uint64(2)) | vals[i:i + n_win]
                clean = (bad[length:length + n_win] - bad[:n_win]) == 0
                idx = np.searchsorted(codes, packed)
                idx[idx >= len(codes)] = 0
                found = np.nonzero(clean & (codes[idx] == packed))[0]
                for pos in found:
                    for guide, strand, pattern in table[length][int(packed[pos])]:
                        if length > PACKED_BASES and ext[pos:pos + length] != pattern:
                            continue
                        out["guide"].append(guide)
                        out["chrom"].append(chrom)
                        out["start"].append(int(offset) + int(pos))
                        out["end"].append(int(offset) + int(pos) + length)
                        out["strand"].append(strand)
        if out["guide"]:
            yield pd.DataFrame(out).astype({"start": "int64", "end": "int64"})


def locate_guides(guides: DataFrame, genome: DataFrame, block: int = PATTERN_BLOCK) -> DataFrame:
    """Every exact hit of each guide on either strand: (guide, chrom, start, end, strand).

    ``guides`` holds one column ``guide`` of distinct upper-case sequences.  The
    patterns (both strands of every guide) are broadcast ``block`` at a time, and
    the genome chunks are scanned in parallel tasks that emit only the hits.
    """
    spark = guides.sparkSession
    patterns = guide_patterns(guides)
    n_patterns, max_len = patterns.agg(F.count(F.lit(1)), F.max(F.length("pattern"))).first()
    if not n_patterns:
        return spark.createDataFrame([], HIT_SCHEMA)
    chunks = extended_chunks(genome, max_len - 1)
    # Scanning is CPU-bound: spread the chunks over every core.
    chunks = chunks.repartition(max(spark.sparkContext.defaultParallelism * 2, 1), "chrom", "offset")
    n_blocks = -(-n_patterns // block)
    blocks = [patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(n_blocks)) == b) for b in range(n_blocks)]
    hits = reduce(DataFrame.union, [_hits_of_block(chunks, patterns_of_block) for patterns_of_block in blocks])
    return hits.dropDuplicates(["guide", "chrom", "start"])


def _hits_of_block(chunks: DataFrame, patterns: DataFrame) -> DataFrame:
    table: dict[int, dict[int, list[tuple[str, str, str]]]] = {}
    for row in patterns.toLocalIterator():
        found = table.setdefault(len(row["pattern"]), {}).setdefault(_pack(row["pattern"][:PACKED_BASES]), [])
        found.append((row["guide"], row["strand"], row["pattern"]))
    shared = chunks.sparkSession.sparkContext.broadcast(table)
    return chunks.mapInPandas(lambda batches: _scan_chunks(batches, shared.value), HIT_SCHEMA)


def resolve_unique_hits(guides: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per guide: its hit count, and coordinates only when there is exactly one hit."""
    per_guide = hits.groupBy("guide").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.min("chrom").alias("chrom"), F.min("start").alias("start"), F.min("end").alias("end"),
    )
    joined = guides.select("guide").join(per_guide, "guide", "left")
    unique = F.col("n_hits") == 1
    return joined.select(
        "guide",
        F.coalesce(F.col("n_hits"), F.lit(0)).alias("n_hits"),
        F.when(unique, F.col("chrom")).alias("chrom"),
        F.when(unique, F.col("start")).alias("start"),
        F.when(unique, F.col("end")).alias("end"),
    )
