"""Find personal identifiers: exact formats first, then others by the words before them.

E-mail addresses, IP addresses, payment cards and phone numbers of a strict
format are the seeds.  The words in front of a seed form a pattern.  A pattern is
trusted when most of the identifier-like strings behind it are known to be of one
kind.  All its strings of that kind are then known too, and may make further
patterns trusted, until no more are found.  Strings of a looser format (a phone
number without country code, a card with a typing error, ...) behind trusted
patterns are added to the seeds' spans.

Offsets are code points, the end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guidescope.llm.row_keys import with_row_key
from guidescope.session import materialize

KINDS = ["email", "ip", "card", "phone"]

# Runs of characters are entered at their first one and given up as a whole, so long words cost no retries.
ADDRESS_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NEXT_ADDRESS = re.compile(r"(?<![A-Za-z0-9._%+-])" + ADDRESS_HERE.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")

# Looser formats that only a trusted pattern turns into an identifier.
NUMBER = re.compile(r"\(?[0-9][0-9 ()./-]*[0-9]")
NETWORK = re.compile(r"[0-9A-Fa-f]*(?:[.:][0-9A-Fa-f]*){3,}")
# Words of digits with only this between them are one number.
DIGITS, BETWEEN = re.compile(r"[0-9][0-9()./-]*"), re.compile(r"[ ().-]+")

# Patterns need this many different known strings, and this share of all strings behind them.
LEAST_KNOWN, LEAST_CONFIDENCE = 5, 0.8
PATTERN_WORDS, PATTERN_CHARS = 2, 60


def passes_luhn(digits: str) -> bool:
    """Luhn's check sum: every second digit from the right counts double, by its digit sum."""
    doubled = "0246813579"
    return sum(int(d) if k % 2 == 0 else int(doubled[int(d)]) for k, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; the next may begin inside the run of characters that ended the last."""
    found = NEXT_ADDRESS.search(text) if "@" in text else None
    while found:
        yield found.span()
        found = ADDRESS_HERE.match(text, found.end()) or NEXT_ADDRESS.search(text, found.end())


def seed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything in a strict format, by kind and then by place."""
    if not HINT.search(text):
        return []
    spans = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m.group().split("."))):
            spans.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = "".join(filter("0123456789".__contains__, m.group()))
            if least <= len(digits) <= most and (kind != "card" or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def candidates(text: str, covered: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Places of words with digits or an @ outside the sorted spans ``covered``; a number written in groups is one."""
    at, held, joins = 0, None, False
    for m in re.finditer(r"\S+", text):
        if not HINT.search(m.group()):
            continue
        word = m.group().strip(".,;:!?\"'()[]<>")
        start = m.start() + m.group().find(word)
        end = start + len(word)
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if at < len(covered) and covered[at][0] < end:
            continue
        digits = DIGITS.fullmatch(word) is not None and not NETWORK.fullmatch(word)
        if joins and digits and BETWEEN.fullmatch(text, held[1], start):
            held = held[0], end
            continue
        if held:
            yield with_bracket(text, *held)
        held, joins = (start, end), digits
    if held:
        yield with_bracket(text, *held)


def with_bracket(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the bracket before it, if that is closed inside."""
    closing, opening = text.find(")", start, end), text.find("(", start, end)
    return start - (start > 0 and text[start - 1] == "(" and closing >= 0 and not 0 <= opening < closing), end


def looser_kind(word: str) -> str | None:
    """The kind that a string without a strict format might be; "other" for remaining strings with digits."""
    if "@" in word[1:-1]:
        return "email"
    digits = sum(map("0123456789".__contains__, word))
    if digits and NUMBER.fullmatch(word) and 7 <= digits <= 19:
        return "card" if digits >= 13 else "phone"
    if digits and NETWORK.fullmatch(word):
        return "ip"
    return "other" if digits else None


def pattern_before(text: str, start: int) -> str:
    """The last words before a place, in lower case; empty where there are fewer."""
    words = text[max(0, start - PATTERN_CHARS) : start].lower().split()[-PATTERN_WORDS:]
    return " ".join(words) if len(words) == PATTERN_WORDS else ""


def mentions(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, kind, start, end, seed, pattern, string) of all seeds and all other strings with digits or an @."""

    def find(batches):
        for batch in batches:
            rows = []
            for doc, content in zip(batch["key"], batch["text"]):
                if not isinstance(content, str) or not HINT.search(content):
                    continue
                seeds = seed_spans(content)
                covered = sorted((a, b) for _, a, b in seeds)
                rows += [(doc, kind, a, b, True, pattern_before(content, a), content[a:b]) for kind, a, b in seeds]
                for a, b in candidates(content, covered):
                    kind = looser_kind(content[a:b])
                    if kind:
                        rows.append((doc, kind, a, b, False, pattern_before(content, a), content[a:b]))
            yield pd.DataFrame(rows, columns=["key", "kind", "start", "end", "seed", "pattern", "string"])

    schema = f"key {docs.schema[key].dataType.simpleString()}, kind string, start long, end long, seed boolean, pattern string, string string"
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(find, schema)
    return found.withColumn("string", F.xxhash64("string"))


def trusted_patterns(found: DataFrame) -> DataFrame:
    """(pattern, kind) of the patterns whose strings are known well enough, by format or from other patterns.

    Only trusted patterns make their strings known, so none has a say in its own trust.
    """
    edges = materialize(found.where("pattern != ''").groupBy("pattern", "kind", "string").agg(F.max("seed").alias("seed")))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("strings"))
    seeds = edges.where("seed").select("kind", "string")
    known, trusted = seeds.distinct(), 0
    while True:
        patterns = materialize(
            edges.where("kind != 'other'").join(known, ["kind", "string"], "left_semi")
            .groupBy("pattern", "kind").agg(F.count("*").alias("known"))
            .where(F.col("known") >= LEAST_KNOWN)
            .join(sizes, "pattern")
            .where(F.col("known") / F.col("strings") >= LEAST_CONFIDENCE)
            .select("pattern", "kind")
        )
        before, trusted = trusted, patterns.count()
        if trusted == before:
            return patterns
        known = edges.join(patterns, ["pattern", "kind"], "left_semi").select("kind", "string").union(seeds).distinct()


def find_identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, kind, start, end, seed): one row per identifier; ``seed`` is false for those found by their pattern."""
    found = materialize(mentions(docs, key, text))
    added = found.where(~F.col("seed")).join(trusted_patterns(found), ["pattern", "kind"], "left_semi")
    return found.where("seed").unionByName(added).select(F.col("key").alias(key), "kind", "start", "end", "seed")


def spans_by_document(identifiers: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, spans): each document's identifiers in the order of ``KINDS`` and then by place."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return identifiers.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(order.alias("place"), "start", "end", "kind", "seed"))).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for content, own in zip(texts, found):
            if own is not None and len(own):
                parts, done = [], 0
                for s in sorted(own, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= done:
                        parts += [content[done : s["start"]], f"[{s['kind']}]"]
                    done = max(done, s["end"])
                content = "".join([*parts, content[done:]])
            out.append(content)
        return pd.Series(out, dtype=object)

    return replace(text, spans)


def mask_identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents and columns, with the identifiers in their texts masked."""
    rows, row = with_row_key(docs, key)
    spans = spans_by_document(find_identifiers(rows, row, text), row).select(F.col(row).alias("__key"), F.col("spans").alias("__spans"))
    joined = rows.join(spans, F.col(row) == F.col("__key"), "left")
    masked = F.when(F.col("__spans").isNull(), rows[text]).otherwise(mask(rows[text], F.col("__spans")))
    return joined.select(*[masked.alias(c) if c == text else rows[c] for c in docs.columns])
