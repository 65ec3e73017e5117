"""Byte-level BPE encoding and decoding by speculation and verification.

A word's tokens are first guessed by greedy longest match against the
vocabulary.  The guess is the BPE result exactly when every pair of adjacent
tokens is *compatible*: while both tokens are being merged together from their
bytes, no merge rule may ever join the pieces that touch at their boundary.
That test is vectorised over all pairs of a batch of new words; only words with
an incompatible pair run the merge rules one by one.

Null texts count as empty and give no tokens.  A text of any length is encoded
whole.  Equal texts give equal tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guidescope.llm.texts import sized_parts, text_groups

# How the byte-level vocabulary cuts a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Encoded chunks kept per Python worker; the cache is emptied when it is full.
CACHE_ENTRIES = 300_000
# Total characters and tokens the cache may hold, whatever the length of its chunks.
CACHE_CHARS = 12_000_000
# Words up to this many bytes are merged many at a time, longer ones one by one.
SHORT_WORD = 64
# Texts are encoded together up to this many characters, so that their new words share one check.
GROUP_CHARS = 500_000

TWO_SPACES = re.compile(r"\s\s")

NEVER = np.int64(1) << 40


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class KeyTable:
    """A fixed map from int64 keys to int64 values, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(4 * len(keys) + 1).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, dtype=np.int64), np.full(1 << self.bits, -1, dtype=np.int64)
        slots = self._slot(keys)
        while len(keys):
            first = np.zeros(len(keys), dtype=bool)
            first[np.unique(slots, return_index=True)[1]] = True
            put = first & (self.keys[slots] < 0)
            self.keys[slots[put]], self.values[slots[put]] = keys[put], values[put]
            keys, values, slots = keys[~put], values[~put], (slots[~put] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray, missing: int = -1) -> np.ndarray:
        """The value of each key, ``missing`` where there is none."""
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], missing)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class BytePairCodec:
    """Encoder and decoder of one vocabulary file in the `tokenizers` JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max(max(vocab.values()), *added.values(), 0) + 1
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            if token not in added:
                self.bytes_of[i] = bytes(alphabet[c] for c in token)
        for token, i in added.items():
            self.bytes_of[i] = token.encode()
        self.text_of = [str(i) for i in range(size)]
        self.added = added
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words = regex.compile(WORD_PATTERN)

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.size, self.made = size, made
        self.rule = {(a, b): (k, c) for k, (a, b, c) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        self.byte_id = np.zeros(256, dtype=np.int64)
        for token, i in vocab.items():
            if token in alphabet:
                self.byte_id[alphabet[token]] = i

        # Per token: the rule that makes it (-1 for single bytes) and its two parts.
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        self.pair_ranks = KeyTable(left * size + right, np.arange(len(made)))

        # Tokens that merging their own bytes gives back; only these are guessed.
        # A token made by several rules has no single history, so it is never guessed.
        several = np.bincount(made, minlength=size) > 1
        whole = ~several
        whole[made] &= self._apart(left, right, joined_last=True)
        for a, b, c in zip(left.tolist(), right.tolist(), made.tolist()):
            whole[c] &= whole[a] and whole[b]
        known = [i for t, i in vocab.items() if t not in added and whole[i] and (self.rank[i] >= 0 or len(self.bytes_of[i]) == 1)]
        self._build_trie(known)
        self.forget()

    def _build_trie(self, tokens: list[int]) -> None:
        """The guessable tokens as a byte trie: edges by (node, byte), and each node's token."""
        nodes: dict[bytes, int] = {b"": 0}
        edges = []
        for i in tokens:
            word = self.bytes_of[i]
            for end in range(1, len(word) + 1):
                if word[:end] not in nodes:
                    nodes[word[:end]] = len(nodes)
                    edges.append((nodes[word[: end - 1]] * 256 + word[end - 1], nodes[word[:end]]))
        keys, children = np.array(edges, dtype=np.int64).reshape(-1, 2).T
        self.edges = KeyTable(keys, children)
        self.token_at = np.full(len(nodes), -1, dtype=np.int64)
        for i in tokens:
            self.token_at[nodes[self.bytes_of[i]]] = i

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the rule joining each pair, or NEVER."""
        return self.pair_ranks.find(a * self.size + b, missing=NEVER)

    def _apart(self, a: np.ndarray, b: np.ndarray, joined_last: bool = False) -> np.ndarray:
        """Whether adjacent tokens a, b keep their boundary while they are merged.

        Walks back through time: the token made last is undone first, which
        uncovers the piece that touched the boundary before.  A rule joining
        the two touching pieces breaks the boundary if it comes before the
        rules that used them up; among equal rules the leftmost place is first.
        """
        a, b = a.copy(), b.copy()
        a_used, b_used = np.full(len(a), NEVER), np.full(len(a), NEVER)
        apart = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        first = joined_last
        while len(live):
            x, y = a[live], b[live]
            if not first:
                rank = self._pair_rank(x, y)
                broken = (rank < a_used[live]) & (rank <= b_used[live]) & (rank < NEVER)
                apart[live[broken]] = False
                live, x, y = live[~broken], x[~broken], y[~broken]
            first = False
            go_on = (self.rank[x] >= 0) | (self.rank[y] >= 0)
            live, x, y = live[go_on], x[go_on], y[go_on]
            undo_a = self.rank[x] > self.rank[y]
            at, t = live[undo_a], x[undo_a]
            a_used[at], a[at] = self.rank[t], self.right[t]
            at, t = live[~undo_a], y[~undo_a]
            b_used[at], b[at] = self.rank[t], self.left[t]
        return apart

    def _greedy(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Longest-match tokens of words lying side by side in ``data``, by their first byte; -1 elsewhere."""
        token, length = np.full(len(data), -1), np.ones(len(data), dtype=np.int64)
        end = np.repeat(ends, ends - starts)
        at, node, depth = np.arange(len(data)), np.zeros(len(data), dtype=np.int64), 0
        while len(at):
            node = self.edges.find(node * 256 + data[at + depth])
            at, node = at[node >= 0], node[node >= 0]
            depth += 1
            made = self.token_at[node]
            token[at[made >= 0]], length[at[made >= 0]] = made[made >= 0], depth
            more = at + depth < end[at]
            at, node = at[more], node[more]
        chosen = np.full(len(data), -1)
        at = starts
        while len(at):
            chosen[at] = token[at]
            after = at + length[at]
            at = after[after < end[at]]
        return chosen

    def merge(self, word: bytes) -> list[int]:
        """Tokens of a word by the merge rules themselves, lowest rank and leftmost first."""
        ids = self.byte_id[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rule = self.rule
        queue = [(r[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rule.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = rule[a, b][1], -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
                if r := rule.get((ids[i], ids[after[i]])):
                    heapq.heappush(queue, (r[0], i, ids[i], ids[after[i]]))
            if before[i] >= 0 and (r := rule.get((ids[before[i]], ids[i]))):
                heapq.heappush(queue, (r[0], before[i], ids[before[i]], ids[i]))
        return [i for i in ids if i >= 0]

    def merge_many(self, data: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """``merge`` for many short words at once: each step joins one pair in every word.

        ``owner`` tells which word a byte belongs to.  A word's tokens stand at
        the places of its first bytes, followed by -1.
        """
        ids, out = self.byte_id[data], np.full(len(data), -1)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(data) else np.zeros(0, dtype=np.int64)
        owner = np.cumsum(np.r_[0, owner[1:] != owner[:-1]]) if len(data) else owner
        ranks = np.full(len(ids), NEVER)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self._pair_rank(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            best = np.minimum.reduceat(ranks, starts)
            over = best == NEVER
            if over.any():
                keep = np.repeat(~over, sizes)
                out[spans(first[owner[starts[over]]], sizes[over])] = ids[~keep]
                ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
                continue
            hits = np.flatnonzero(ranks == np.repeat(best, sizes))
            at = hits[np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]]
            ids[at] = self.made[best]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            at -= np.arange(len(at))
            for i in (at, at[at > 0] - 1):
                inner = i[i + 1 < len(ids)]
                same = owner[inner] == owner[inner + 1]
                ranks[i] = NEVER
                ranks[inner[same]] = self._pair_rank(ids[inner[same]], ids[inner[same] + 1])
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in a row, and each word's number of tokens.

        Guesses every word, checks all adjacent pairs at once, and merges only
        the words with an incompatible pair.
        """
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        data = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.int64)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(raw)), sizes)
        tokens = self._greedy(data, ends - sizes, ends)
        at = np.flatnonzero(tokens >= 0)
        same = owner[at[:-1]] == owner[at[1:]]
        a, b = at[:-1][same], at[1:][same]
        wrong = np.zeros(len(raw), dtype=bool)
        wrong[owner[a[~self._apart(tokens[a], tokens[b])]]] = True
        wrong[owner[(ends - sizes)[tokens[ends - sizes] < 0]]] = True
        redo = np.repeat(wrong & (sizes <= SHORT_WORD), sizes)
        tokens[redo] = self.merge_many(data[redo], owner[redo])
        for k in np.flatnonzero(wrong & (sizes > SHORT_WORD)).tolist():
            ids = self.merge(raw[k])
            tokens[ends[k] - sizes[k] : ends[k]] = ids + [-1] * (len(raw[k]) - len(ids))
        kept = tokens >= 0
        return tokens[kept], np.bincount(owner[kept], minlength=len(raw))

    def _words(self, text: str) -> list[str]:
        """The words of a text; strings of added tokens stand alone."""
        if self.split_added is None or not any(t in text for t in self.added):
            return self.words.findall(text)
        out = []
        for piece in self.split_added.split(text):
            out += [piece] if piece in self.added else self.words.findall(piece)
        return out

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text that are words, or can be cut into words on their own.

        A word never reaches over a space that stands alone between other
        characters, so most texts fall apart there without a pattern search.
        """
        if TWO_SPACES.search(text) or "\0" in text or any(t in text for t in self.added):
            return self._words(text)
        first, *rest = text.replace(" ", "\0 ").split("\0")
        return self.words.findall(first) + rest

    def forget(self) -> None:
        """Empty the cache: per chunk, where its tokens start in one long array, and how many there are."""
        self.known = {t: k for k, t in enumerate(self.added)}
        self.tokens = [np.array(list(self.added.values()), dtype=np.int64)]
        self.counts = [np.ones(len(self.added), dtype=np.int64)]
        self.chars = 0

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks together and add them to the cache."""
        # Chunks from a single space on can stand in one text, since no word reaches over it.
        chunks.sort(key=lambda c: len(c) > 1 and c[0] == " " and not c[1].isspace())
        alone = next((k for k, c in enumerate(chunks) if len(c) > 1 and c[0] == " " and not c[1].isspace()), len(chunks))
        words = chunks[:alone] + self.words.findall("".join(chunks[alone:]))
        tokens, sizes = self.encode_words(words)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        chunk_ends = np.cumsum(np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks)))
        last = np.searchsorted(ends, chunk_ends)
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.tokens.append(tokens)
        self.counts.append(np.diff(np.cumsum(sizes)[last], prepend=0))
        self.chars += int(chunk_ends[-1])

    def encode_all(self, texts) -> Iterator[np.ndarray]:
        """Token ids of each whole text, None counting as empty."""
        for group in text_groups(texts, GROUP_CHARS):
            if len(self.known) > CACHE_ENTRIES or self.chars > CACHE_CHARS:
                self.forget()
            chunks = [self._chunks(t) for t in group]
            if new := list(set().union(*chunks).difference(self.known)):
                self._learn(new)
                self.tokens, self.counts = [np.concatenate(self.tokens)], [np.concatenate(self.counts)]
            counts = self.counts[0]
            starts = np.cumsum(counts) - counts
            for parts in chunks:
                at = np.fromiter(map(self.known.__getitem__, parts), dtype=np.int64, count=len(parts))
                yield self.tokens[0][spans(starts[at], counts[at])]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of one whole text."""
        return next(self.encode_all([text]))

    def decode(self, ids) -> str:
        """The text of token ids; byte sequences that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


def load_codec(spark: SparkSession, vocabulary: str):
    """The codec of a local vocabulary file, broadcast (its size is that of the vocabulary)."""
    with open(vocabulary, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(BytePairCodec(f.read()))


def encode_column(text: Column, codec) -> Column:
    """Token ids (array of int) of a text column."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids.astype(np.int32) for ids in codec.value.encode_all(texts)], dtype=object)

    return encode(text)


def checked_tokens(docs: DataFrame, codec) -> DataFrame:
    """Documents with ``token_ids`` and ``restored`` in place of the text.

    ``restored`` tells that decoding the token ids gives the text back.  Columns
    of these names are replaced; all others stay.  A task holds the tokens of
    about ``GROUP_CHARS`` of text at a time, or of one longer text, and leaves
    no cache behind in its Python worker.
    """
    others = [f for f in docs.schema if f.name not in ("text", "token_ids", "restored")]
    names = [f.name for f in others]
    made = T.StructType().add("token_ids", T.ArrayType(T.IntegerType())).add("restored", T.BooleanType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec.value
        try:
            for batch in batches:
                for part in sized_parts(batch, "text", GROUP_CHARS):
                    texts = part.column("text").to_pylist()
                    ids = [i.astype(np.int32) for i in own.encode_all(texts)]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    restored = pa.array([own.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)], pa.bool_())
                    yield pa.RecordBatch.from_arrays([*map(part.column, names), tokens, restored], [*names, "token_ids", "restored"])
        finally:
            own.forget()

    return docs.select(*names, "text").mapInArrow(encode, T.StructType([*others, *made]))


def decode_column(ids: Column, codec) -> Column:
    """Text of a column of token ids; null for null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else codec.value.decode(ids) for ids in rows], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every document with its ``token_ids``; a column of that name is replaced."""
    return docs.withColumn("token_ids", encode_column(F.col("text"), load_codec(docs.sparkSession, vocabulary)))
