"""Near duplicates by 64-bit fingerprints of word shingles (SimHash), found through a multi-index.

Each shingle of a text votes with the bits of its hash; a bit of the fingerprint is set
where over half of the shingles set it.  Texts that differ little have fingerprints that
differ in few bits.  Two fingerprints with at most 3 different bits have a half (32 bits)
in which they differ in at most one.  So both halves of every fingerprint are entered in a
table, and every half and its neighbours at one bit are looked up there.  A bit that differs
is set in one of the two only, so it is enough to look up neighbours with one more bit set.
What meets in the table is compared in full.

Equal fingerprints are compared once, whatever their number.  Where many different ones
meet, they are split into blocks and each two blocks are compared in a task of their own;
only the links that connect further fingerprints are returned, never all pairs.

Words are cut at ASCII white space and lower-cased in A-Z; shingles count as often as they
occur.  A text with fewer words has its whole word sequence as the only shingle.  Null texts
and texts without words have fingerprint zero and are linked like any others.  Every row
gets a result; rows that share a key share its component.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from guidescope.llm.components import connected_components
from guidescope.session import materialize

WORDS, SEED = 3, 42
DISTANCE = 3
# Shingles hashed at once.
PIECE = 1 << 16
# Different fingerprints compared in one task; where more meet, each two blocks are compared apart.
BLOCK = 4096


def fingerprint(text: str | None) -> int:
    """The 64 majority bits of a text's hashed shingles."""
    data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
    solid = (data != 32) & ((data < 9) | (data > 13))
    # One space is left after every word.
    kept = solid | np.r_[False, solid[:-1]]
    plain = np.where(solid, data, np.uint8(32))[kept]
    if len(plain) and plain[-1] != 32:
        plain = np.r_[plain, np.uint8(32)]
    ends = np.flatnonzero(plain == 32)
    if not len(ends):
        return 0
    starts = np.r_[0, ends[:-1] + 1]
    width = min(WORDS, len(ends))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    view, digest, votes = memoryview(plain.tobytes()), xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), PIECE):
        spans = zip(starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist())
        hashes = np.array([digest(view[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts), bitorder="little").tobytes(), "little", signed=True)


@F.pandas_udf(LongType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts], dtype="int64")


def halves(mark: str) -> Column:
    """Both halves of a fingerprint, each with its number."""
    low, high = F.col(mark).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(mark, 32)
    return F.explode(F.array(*[F.struct(F.lit(k).alias("half"), v.alias("bits")) for k, v in enumerate((low, high))]))


def meeting_marks(marks: DataFrame) -> DataFrame:
    """(half, bits, mark): fingerprints entered or looked up under each half that is in the table."""
    table = marks.select("mark", halves("mark").alias("h")).select("h.half", "h.bits", "mark")
    near = (
        table.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(31))))
        .withColumn("raised", F.col("bits").bitwiseOR(F.expr("shiftleft(1L, bit)")))
        .where("raised != bits").select("half", F.col("raised").alias("bits"), "mark")
    )
    return table.union(near.join(table.select("half", "bits").distinct(), ["half", "bits"], "left_semi"))


def compared_groups(meeting: DataFrame) -> DataFrame:
    """Arrays of at most two blocks of fingerprints, which together compare all that meet."""
    sizes = meeting.groupBy("half", "bits").agg(F.count("*").alias("size")).where("size > 1")
    blocks, own = F.ceil(F.col("size") / BLOCK), F.pmod(F.xxhash64("mark"), "blocks")
    return (
        meeting.join(sizes.select("half", "bits", blocks.alias("blocks")), ["half", "bits"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("half", "bits", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"))
        .agg(F.collect_set("mark").alias("marks"))
        .where(F.size("marks") > 1).select("marks")
    )


def near_marks(groups: DataFrame) -> DataFrame:
    """(a, b): near fingerprints, as few pairs as connect all near ones of each group."""

    def link(batches):
        for batch in batches:
            links = []
            for marks in batch["marks"]:
                label = np.arange(len(marks))
                for k in range(len(marks) - 1):
                    near = k + 1 + np.flatnonzero(np.bitwise_count((marks[k + 1 :] ^ marks[k]).view(np.uint64)) <= DISTANCE)
                    for other, at in zip(*np.unique(label[near], return_index=True)):
                        if other != label[k]:
                            links.append((marks[k], marks[near[at]]))
                            label[label == other] = label[k]
            yield pd.DataFrame(np.array(links, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])

    return groups.mapInPandas(link, "a long, b long")


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): the component is named by its smallest key."""
    marked = materialize(docs.select(F.col(key).alias("key"), fingerprint_column(text).alias("mark")))
    owners = materialize(marked.groupBy("mark").agg(F.min("key").alias("owner")))
    labels = connected_components(near_marks(compared_groups(meeting_marks(owners.select("mark")))))
    labelled = owners.join(labels, F.col("mark") == F.col("node"), "left").select("mark", "owner", F.coalesce("label", "mark").alias("label"))
    names = labelled.join(labelled.groupBy("label").agg(F.min("owner").alias("component_id")), "label").select("mark", "component_id")
    digits = F.lpad(F.lower(F.hex("mark")), 16, "0")
    return marked.join(names, "mark").select(F.col("key").alias(key), digits.alias("fingerprint"), "component_id")
