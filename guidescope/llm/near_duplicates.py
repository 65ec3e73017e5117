"""Exact similarity join of documents on their word n-grams, by a prefix tree.

Two documents are linked when the Jaccard similarity of their n-gram sets
reaches a threshold.  All n-grams stand in one global order, rare ones first.
Similar sets then share an n-gram among the first ones of both, so only sets that
meet there are compared.  The sets that meet are stored in a trie.  A set is
compared with all others by walking down the trie: what it shares with a node
counts for everything below, and a branch is left as soon as the lengths that
remain below it cannot reach the threshold.

Equal sets are compared once, whatever their number.  Of the links within a trie
only those that connect further sets are returned, never all pairs.

A text with fewer words than an n-gram has its whole word sequence as its only
element.  Null texts and texts without words have empty sets, which are linked
with nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.llm.components import connected_components
from guidescope.llm.row_keys import with_row_key
from guidescope.llm.shingles import ShingleHasher
from guidescope.llm.texts import sorted_groups
from guidescope.session import materialize

WORDS, PERCENT = 5, 75

# Frequencies are counted in this many slots; n-grams that share one only change the order.
SLOTS = 1 << 20
# Every set is also summed up by the number of its n-grams in each of these bins, which bounds overlaps.
BINS = 512
# The filter that tells which texts are needed again; when full, it lets more texts pass.
FILTER_BITS = 1 << 25
# Sets in one trie; where more meet, they are split into blocks and each two blocks share a trie.
BLOCK = 4096
# Depth of a trie in nodes, and the least n-grams in a node.
LEVELS, LEAST_NODE = 16, 32


def needed(a, b):
    """Common n-grams that sets of sizes a and b need: t * (a + b) / (1 + t), rounded up."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def slots(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(SLOTS)).astype(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(key, size, set_id, bins) of every document, and one row per task with its n-grams counted by slot."""

    def sign(batches):
        hasher, counts = ShingleHasher(WORDS), np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            rows, seen, waiting = [], [], 0
            for key, grams in zip(batch["key"], hasher.of_texts(batch["text"])):
                if not len(grams):
                    rows.append((key, 0, None, None))
                    continue
                bins = np.bincount((grams % np.uint64(BINS)).astype(np.int64), minlength=BINS)
                set_id = int(grams.sum(dtype=np.uint64).view(np.int64))
                rows.append((key, len(grams), set_id, bins.astype(np.uint8).tobytes() if bins.max() < 256 else None))
                seen.append(grams)
                waiting += len(grams)
                if waiting > SLOTS:
                    counts += np.bincount(slots(np.concatenate(seen)), minlength=SLOTS)
                    seen, waiting = [], 0
            if seen:
                counts += np.bincount(slots(np.concatenate(seen)), minlength=SLOTS)
            keys, sizes, ids, bins = zip(*rows) if rows else ((), (), (), ())
            # A column of whole numbers with gaps must not pass through floats.
            yield pd.DataFrame({"key": keys, "size": sizes, "set_id": pd.array(ids, dtype="Int64"), "bins": bins, "counts": None})
        yield pd.DataFrame({"key": [None], "size": [None], "set_id": [None], "bins": [None], "counts": [np.minimum(counts, 255).astype(np.uint8).tobytes()]})

    return docs.mapInPandas(sign, f"key {docs.schema['key'].dataType.simpleString()}, size long, set_id long, bins binary, counts binary")


def slot_frequencies(counts: DataFrame) -> np.ndarray:
    """Sum of all tasks' counts by slot; the driver gets four arrays of fixed size."""

    def add(batches):
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for part in batch["counts"]:
                total += np.frombuffer(part, dtype=np.uint8)
        # Single precision keeps the order of magnitude, which is all that the order needs.
        yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})

    parts = counts.select("counts").repartition(4).mapInPandas(add, "total binary").toLocalIterator()
    return sum((np.frombuffer(row["total"], dtype=np.float32) for row in parts), np.zeros(SLOTS, dtype=np.float32))


def in_global_order(grams: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """A set's n-grams by frequency, rare ones first, then by value."""
    return grams[np.argsort(frequency[slots(grams)], kind="stable")]


def prefix_entries(docs: DataFrame, frequency) -> DataFrame:
    """(gram, set_id) for the first n-grams of every set; similar sets have one in common."""

    def enter(batches):
        hasher = ShingleHasher(WORDS)
        for batch in batches:
            grams, ids = [], []
            for own in hasher.of_texts(batch["text"]):
                if len(own):
                    first = len(own) - (PERCENT * len(own) + 99) // 100 + 1
                    grams.append(in_global_order(own, frequency.value)[:first].view(np.int64))
                    ids.append(np.full(first, own.sum(dtype=np.uint64).view(np.int64)))
            if grams:
                found = pd.DataFrame({"gram": np.concatenate(grams), "set_id": np.concatenate(ids)})
                yield found.drop_duplicates()

    return docs.select("text").mapInPandas(enter, "gram long, set_id long")


def meeting_sets(entries: DataFrame) -> DataFrame:
    """(first, set_id): sets that meet at some n-gram, under the smallest set there."""

    def meet(batches):
        gram, first = None, None
        for batch in batches:
            if not len(batch):
                continue
            grams, ids = batch["gram"].to_numpy(), batch["set_id"].to_numpy()
            new = np.r_[gram is None or grams[0] != gram, grams[1:] != grams[:-1]]
            start = np.maximum.accumulate(np.where(new, np.arange(len(grams)), -1))
            firsts = np.where(start >= 0, ids[start], first if first is not None else 0)
            gram, first = grams[-1], firsts[-1]
            met = firsts != ids
            yield pd.DataFrame({"first": firsts[met], "set_id": ids[met]}).drop_duplicates()

    placed = entries.repartition("gram").sortWithinPartitions("gram", "set_id")
    return placed.mapInPandas(meet, "first long, set_id long").distinct()


def tries(meeting: DataFrame) -> DataFrame:
    """(first, low, high, set_id): the sets of each trie; large groups have one for every two blocks."""
    members = meeting.union(meeting.select("first", F.col("first").alias("set_id")).distinct())
    blocks = members.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_id"), "blocks"), F.col("other")
    return (
        members.join(blocks, "first")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("first", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "set_id")
    )


def with_partner(members: DataFrame, signed: DataFrame) -> DataFrame:
    """The sets of each trie that may be similar to another one there, by sizes and bins.

    The smaller of two bins bounds the n-grams that sets have in common there.
    """

    def look(batches):
        for key, group in sorted_groups(batches, ["first", "low", "high"]):
            sizes = group["size"].to_numpy()
            known = group["bins"].notna().to_numpy()
            bins = np.zeros((len(group), BINS), dtype=np.uint8)
            bins[known] = np.frombuffer(b"".join(group["bins"][known]), dtype=np.uint8).reshape(-1, BINS)
            keep = ~known
            for i in np.flatnonzero(known).tolist():
                if not keep[i]:
                    fits = np.flatnonzero(needed(sizes, sizes[i]) <= np.minimum(sizes, sizes[i]))
                    common = np.where(known[fits], np.minimum(bins[fits], bins[i]).sum(axis=1, dtype=np.int64), SLOTS)
                    fits = fits[(common >= needed(sizes[fits], sizes[i])) & (fits != i)]
                    keep[fits] = True
                    keep[i] = len(fits) > 0
            yield group.loc[keep, ["first", "low", "high", "set_id"]]

    keys = ["first", "low", "high"]
    return (
        members.join(signed, "set_id").select(*keys, "set_id", "size", "bins")
        .repartition(*keys).sortWithinPartitions(*keys)
        .mapInPandas(look, "first long, low long, high long, set_id long")
    )


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit array with the hashes of all keys set; its size is fixed."""
    slot = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(key), 64L) as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[words["word"]] = words["bits"]
    return bits


def ordered_sets(docs: DataFrame, owners: DataFrame, frequency) -> DataFrame:
    """(set_id, grams) of the documents in ``owners`` (key, set_id), n-grams in global order."""
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(owners))

    def order(batches):
        hasher = ShingleHasher(WORDS)
        for batch in batches:
            slot = batch["hash"].to_numpy() % FILTER_BITS
            batch = batch[(bits.value[slot >> 6] >> (slot & 63)) & 1 == 1]
            grams = [in_global_order(own, frequency.value).view(np.int64) for own in hasher.of_texts(batch["text"])]
            yield pd.DataFrame({"key": batch["key"].to_numpy(), "grams": pd.Series(grams, dtype=object)})

    found = docs.select("key", "text", F.xxhash64("key").alias("hash")).mapInPandas(order, f"key {docs.schema['key'].dataType.simpleString()}, grams array<long>")
    return found.join(owners, "key").select("set_id", "grams")


class Trie:
    """Sets of n-grams in global order; a node holds those between two depths that its sets share."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda k: sets[k].tobytes())
        ordered = [sets[k] for k in self.order]
        self.sizes = np.array([len(s) for s in ordered])
        values, flat = np.unique(np.concatenate(ordered), return_inverse=True)
        self.marks = np.zeros(len(values), dtype=np.int64)
        starts = np.cumsum(self.sizes) - self.sizes
        self.sets = [flat[a : a + n] for a, n in zip(starts.tolist(), self.sizes.tolist())]
        common = np.array([0, *(self._common(a, b) for a, b in zip(ordered, ordered[1:]))])
        step = max(LEAST_NODE, -(-int(self.sizes.max()) // LEVELS))
        self.levels = []
        rows, parent = np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
        for depth in range(0, int(self.sizes.max()), step):
            # Rows are sorted, so those below one node are neighbours.
            inside = self.sizes[rows] > depth
            rows, parent = rows[inside], parent[inside]
            ends = np.minimum(self.sizes[rows], depth + step)
            new = np.r_[True, (np.diff(rows) > 1) | (common[rows[1:]] < ends[1:]) | (ends[1:] != ends[:-1])]
            first = np.flatnonzero(new)
            node = np.cumsum(new) - 1
            content = np.concatenate([flat[starts[r] + depth : starts[r] + e] for r, e in zip(rows[first].tolist(), ends[first].tolist())])
            widths = ends[first] - depth
            below = self.sizes[rows]
            self.levels.append((content, np.cumsum(widths) - widths, widths, parent[first], np.minimum.reduceat(below, first), np.maximum.reduceat(below, first) - ends[first], rows, node, ends))
            parent = node

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        """Length of the common beginning of two sets."""
        n = min(len(a), len(b))
        differs = np.flatnonzero(a[:n] != b[:n])
        return int(differs[0]) if len(differs) else n

    def similar_to(self, k: int) -> np.ndarray:
        """Places of the sets similar to the one at place k, itself included."""
        head, size = self.sets[k], len(self.sets[k])
        self.marks[head] = 1
        shared, alive, out = np.zeros(len(self.sets), dtype=np.int64), np.ones(len(self.sets), dtype=bool), []
        for content, starts, widths, parent, shortest, rest, rows, node, ends in self.levels:
            live = alive[parent]
            if not live.any():
                break
            count = np.zeros(len(starts), dtype=np.int64)
            if live.all():
                count = np.add.reduceat(self.marks[content], starts)
            else:
                at = np.repeat(live, widths)
                count[live] = np.add.reduceat(self.marks[content[at]], np.cumsum(widths[live]) - widths[live])
            shared = shared[parent] + count
            alive = live & (shared + np.minimum(rest, size - shared) >= needed(shortest, size))
            done = (self.sizes[rows] == ends) & alive[node]
            fits = rows[done]
            out.append(fits[shared[node[done]] >= needed(self.sizes[fits], size)])
        self.marks[head] = 0
        return np.concatenate(out) if out else np.zeros(0, dtype=np.int64)


def similar_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): similar sets, as few pairs as connect all similar sets of each trie."""

    def link(batches):
        for _, group in sorted_groups(batches, ["first", "low", "high"]):
            if len(group) < 2:
                continue
            trie, ids = Trie(list(group["grams"])), group["set_id"].to_numpy()
            ids = ids[trie.order]
            label, links = np.arange(len(ids)), []
            for k in range(len(ids)):
                near = trie.similar_to(k)
                for other in np.unique(label[near]).tolist():
                    if other != label[k]:
                        links.append((ids[k], ids[near[label[near] == other][0]]))
                        label[label == other] = label[k]
                if len(links) == len(ids) - 1:
                    break
            yield pd.DataFrame(links, columns=["a", "b"])

    keys = ["first", "low", "high"]
    return (
        members.join(sets, "set_id").repartition(*keys).sortWithinPartitions(*keys)
        .select(*keys, "set_id", "grams").mapInPandas(link, "a long, b long")
    )


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id): the component is named by its smallest key."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = materialize(signatures(docs))
    frequency = docs.sparkSession.sparkContext.broadcast(slot_frequencies(signed.where("counts is not null")))
    signed = signed.where("counts is null").drop("counts")
    owners = signed.where("set_id is not null").groupBy("set_id").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("bins").alias("bins"))
    meeting = materialize(meeting_sets(prefix_entries(docs, frequency)))
    members = materialize(with_partner(tries(meeting), owners.drop("key")))
    owners = owners.select("set_id", "key")
    sets = ordered_sets(docs, materialize(owners.join(members.select("set_id").distinct(), "set_id")), frequency)
    labels = connected_components(similar_sets(members, sets))

    of_set = owners.join(labels, F.col("set_id") == F.col("node"), "left").select("set_id", F.coalesce("label", "set_id").alias("label"), F.col("key").alias("owner"))
    names = of_set.join(of_set.groupBy("label").agg(F.min("owner").alias("component")), "label").select("set_id", "component")
    return signed.join(names, "set_id", "left").select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every group of similar ones; all columns stay.

    That with the smallest key is kept, or the first row where keys are missing or repeated.
    """
    rows, row = with_row_key(docs, key)
    kept = similar_groups(rows, row, text).where(F.col(row) == F.col("component_id")).select(F.col(row).alias("__key"))
    return rows.join(kept, F.col(row) == F.col("__key"), "left_semi").select(docs.columns)
