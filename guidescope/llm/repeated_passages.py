"""Remove byte passages of a fixed length that occur more than once in the corpus.

A passage's *anchor* is the piece of half its length with the smallest hash, so
equal passages have equal anchors at the same place.  A run of passages with one
anchor forms a region.  A region that occurs again as a whole is repeated
throughout.  Regions that share only their anchor with others are brought
together in shards.  A shard's suffix array shows which of its passages are
equal: they are neighbours there with a common prefix of full length.  Where one
anchor has more regions than a shard holds, they are split into blocks, and a
block's passages are looked up in the sorted passages of the others by binary
search.

Texts count as their UTF-8 bytes, null texts as empty.  Passages never cross
texts.  Everything is judged on the input, not on what is left.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.llm.shingles import BASE, mixed, powers
from guidescope.llm.texts import sorted_groups, text_groups
from guidescope.session import materialize

# Texts whose regions are found together, in characters.
GROUP_CHARS = 1_000_000
# The filter that tells which regions are needed as text; when full, it lets more pass.
FILTER_BITS = 1 << 25
# Regions of one anchor in a block, and bytes in a shard's suffix array.
BLOCK, SHARD_BYTES = 8192, 2_000_000
# Regions that a task remembers, so that it sends equal ones once.
SEEN_REGIONS = 1_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by windows that double."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


class Regions:
    """Finds the regions of texts for passages of a given length."""

    def __init__(self, length: int):
        self.length, self.piece = length, length // 2
        self.up = self.down = powers(1, 0)

    def of_texts(self, texts: list[str]) -> tuple[bytes, pd.DataFrame]:
        """All bytes in a row, and (text, start, end, anchor, region); ``start`` and ``end`` count within all bytes."""
        raw = [t.encode() for t in texts]
        joined = b"".join(raw)
        if len(joined) > len(self.up):
            self.up, self.down = powers(BASE, 2 * len(joined)), powers(pow(BASE, -1, 1 << 64), 2 * len(joined))
        ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
        n = len(joined) - self.length + 1
        if n <= 0:
            return joined, pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("text", "start", "end", "anchor", "region")})
        data = np.frombuffer(joined, dtype=np.uint8)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        pieces = mixed((sums[self.piece :] - sums[: -self.piece]) * self.down[: len(data) - self.piece + 1])
        # The place fills the low bits, so the leftmost of equal hashes is taken; no text has more bytes than they count.
        places = np.uint64((1 << 31) - 1)
        least = sliding_minimum((pieces & ~places) | np.arange(len(pieces), dtype=np.uint64), self.length - self.piece + 1)
        anchor = (least & places).astype(np.int64)
        owner = np.searchsorted(ends, np.arange(n), side="right")
        inside = np.arange(n) + self.length <= ends[owner]
        edge = np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])]
        start = np.flatnonzero(edge)
        end = np.r_[start[1:], n] + self.length - 1
        start, end = start[inside[start]], end[inside[start]]
        content = mixed((sums[end] - sums[start]) * self.down[start])
        region = mixed(content + mixed(((end - start) * 1024 + (anchor[start] - start)).astype(np.uint64)))
        return joined, pd.DataFrame({"text": owner[start], "start": start, "end": end, "anchor": pieces[anchor[start]].view(np.int64), "region": region.view(np.int64)})


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and each suffix's place there.

    Starts from seven bytes a suffix and doubles the sorted length by the ranks
    of later suffixes; only groups that are still equal are sorted again.
    """
    # Bytes count from 1, so that the end of the data comes before all of them.
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(7, dtype=np.int64)])
    keys = np.zeros(len(data), dtype=np.int64)
    for k in range(7):
        keys = keys * 257 + padded[k : k + len(data)]
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    rank = np.full(len(data) + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    done, at = 7, np.flatnonzero(~(new & np.r_[new[1:], True]))
    while len(at):
        own = order[at]
        later = rank[np.minimum(own + done, len(data))]
        again = np.lexsort((later, rank[own]))
        own, later, group = own[again], later[again], rank[own[again]]
        fresh = np.r_[True, (group[1:] != group[:-1]) | (later[1:] != later[:-1])]
        order[at] = own
        rank[own] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        at, done = at[~(fresh & np.r_[fresh[1:], True])], 2 * done
    return order, rank[:-1]


def common_prefixes(data: bytes, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each place in the order, the number of bytes shared with the suffix before it.

    Taken in text order: without its first byte, a suffix still shares the rest
    with one that stands before it.
    """
    out, common, n = np.zeros(len(order), dtype=np.int64), 0, len(data)
    shared = []
    for i, other in enumerate(np.r_[-1, order[:-1]][rank].tolist()):
        if other < 0:
            common = 0
        else:
            end = n - max(i, other)
            while common + 32 <= end and data[i + common : i + common + 32] == data[other + common : other + common + 32]:
                common += 32
            while common < end and data[i + common] == data[other + common]:
                common += 1
        shared.append(common)
        common = max(0, common - 1)
    out[rank] = shared
    return out


def passages(texts: list[bytes], length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a shard, which of them start a passage, where each text starts, and its size."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(sizes) - sizes
    steps = np.zeros(int(sizes.sum()) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + sizes - length + 1, -1)
    return b"".join(texts), np.cumsum(steps[:-1]) > 0, starts, sizes


def spans_of(found: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(text, start, end) of the stretches that the found passages cover in each text."""
    at = np.flatnonzero(found)
    text = np.searchsorted(starts, at, side="right") - 1
    edge = np.r_[True, (np.diff(at) > 1) | (np.diff(text) > 0)] if len(at) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(edge)
    last = np.r_[first[1:], len(at)] - 1 if len(at) else first
    return list(zip(text[first].tolist(), (at[first] - starts[text[first]]).tolist(), (at[last] - starts[text[first]] + length).tolist()))


def repeated_in_shard(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(text, start, end): the stretches of a shard's texts covered by passages that start again in it."""
    data, starting, starts, sizes = passages(texts, length)
    order, rank = suffix_array(np.frombuffer(data, dtype=np.uint8))
    shared = common_prefixes(data, order, rank)
    places = np.flatnonzero(starting[order])
    found = np.zeros(len(data), dtype=bool)
    if len(places) > 1:
        # Two passages share what all suffixes between them share.
        between = np.minimum.reduceat(np.r_[shared, 0], np.c_[places[:-1] + 1, places[1:] + 1].ravel())[::2]
        equal = between >= length
        found[order[places[1:][equal]]] = True
        found[order[places[:-1][equal]]] = True
    return spans_of(found, starts, sizes, length)


def repeated_across(texts: list[bytes], others: list[bytes], length: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The stretches of two shards covered by passages that both have, looked up by binary search."""
    data, starting, starts, sizes = passages(texts, length)
    more, asked, other_starts, other_sizes = passages(others, length)
    order, _ = suffix_array(np.frombuffer(data, dtype=np.uint8))
    order = order[starting[order]].tolist()
    found, other_found = np.zeros(len(data), dtype=bool), np.zeros(len(more), dtype=bool)
    for i in np.flatnonzero(asked).tolist():
        passage = more[i : i + length]
        at = bisect_left(order, passage, key=lambda k: data[k : k + length])
        if at < len(order) and data[order[at] : order[at] + length] == passage:
            found[order[at]] = other_found[i] = True
    return spans_of(found, starts, sizes, length), spans_of(other_found, other_starts, other_sizes, length)


def open_filter(anchors: DataFrame) -> np.ndarray:
    """A bit array of fixed size with all anchors set."""
    slot = F.pmod("anchor", F.lit(FILTER_BITS))
    words = anchors.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(anchor, 64L) as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[words["word"]] = words["bits"]
    return bits


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(key, start, end): stretches of bytes covered by repeated passages; they may overlap."""
    key_type = docs.schema["key"].dataType.simpleString()

    def regions_of(batches, only=None):
        regions, seen = Regions(length), set()
        for batch in batches:
            at, keys = 0, batch["key"].to_numpy()
            for group in text_groups(batch["text"], GROUP_CHARS):
                joined, found = regions.of_texts(group)
                if only is not None:
                    slot = found["anchor"].to_numpy() % FILTER_BITS
                    found = found[(only.value[slot >> 6] >> (slot & 63)) & 1 == 1]
                    found = found[~found["region"].isin(seen)].drop_duplicates("region")
                    seen = set() if len(seen) > SEEN_REGIONS else seen
                    seen.update(found["region"])
                first = np.cumsum([0, *(len(t.encode()) for t in group)])[found["text"]]
                out = pd.DataFrame({"key": keys[at + found["text"].to_numpy()], "start": found["start"] - first, "end": found["end"] - first, "anchor": found["anchor"], "region": found["region"]})
                if only is not None:
                    out["content"] = [joined[a:b] for a, b in zip(found["start"].tolist(), found["end"].tolist())]
                yield out
                at += len(group)

    schema = f"key {key_type}, start long, end long, anchor long, region long"
    regions = materialize(docs.mapInPandas(regions_of, schema))
    kinds = materialize(regions.groupBy("anchor", "region").agg(F.count("*").alias("times")))
    whole = regions.join(kinds.where("times > 1").select("region").distinct(), "region", "left_semi").select("key", "start", "end")

    # Anchors with different regions: their texts are compared, equal ones once.
    several = materialize(kinds.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("kinds")).where("kinds > 1"))
    wanted = docs.sparkSession.sparkContext.broadcast(open_filter(several))
    texts = (
        docs.mapInPandas(lambda batches: regions_of(batches, wanted), schema + ", content binary")
        .groupBy("anchor", "region").agg(F.first(F.struct("key", "start", "content")).alias("of"))
        .join(several, "anchor").select("anchor", "blocks", F.pmod("region", "blocks").alias("block"), "of.*")
    )
    texts = materialize(texts)

    def in_shards(batches):
        held, last, total = [], None, 0
        for batch in batches:
            out = []
            for row in zip(batch["anchor"], batch["block"], batch["key"], batch["start"], batch["content"]):
                if total > SHARD_BYTES and row[:2] != last:
                    out += [(held[k][2], held[k][3] + a, held[k][3] + b) for k, a, b in repeated_in_shard([r[4] for r in held], length)]
                    held, total = [], 0
                held.append(row)
                last, total = row[:2], total + len(row[4])
            yield pd.DataFrame(out, columns=["key", "start", "end"])
        if held:
            yield pd.DataFrame([(held[k][2], held[k][3] + a, held[k][3] + b) for k, a, b in repeated_in_shard([r[4] for r in held], length)], columns=["key", "start", "end"])

    def across_shards(batches):
        for (_, low, high), group in sorted_groups(batches, ["anchor", "low", "high"]):
            sides = [group[group["block"] == low], group[group["block"] == high]]
            for side, spans in zip(sides, repeated_across(list(sides[0]["content"]), list(sides[1]["content"]), length)):
                keys, starts = side["key"].to_numpy(), side["start"].to_numpy()
                yield pd.DataFrame([(keys[k], starts[k] + a, starts[k] + b) for k, a, b in spans], columns=["key", "start", "end"])

    span = f"key {key_type}, start long, end long"
    own = texts.repartition("anchor", "block").sortWithinPartitions("anchor", "block").mapInPandas(in_shards, span)
    pairs = (
        texts.where("blocks > 1").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("other != block")
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high")
        .mapInPandas(across_shards, span)
    )
    return whole.union(own).union(pairs)


def merged(spans) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(s) for s in out]


def with_repeated_spans(docs: DataFrame, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, spans): every text with the stretches that repeated passages cover, null for none."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spans = repeated_spans(docs, length).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "key", "left").withColumnsRenamed({"key": key, "text": text})
