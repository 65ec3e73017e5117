"""Main text of web pages, by a probabilistic model over the document tree.

Every element and every block of text is a node that is main text or not.  An
element's class and id words, and a block's length and links, speak for one or
the other; so does the state of its parent, in a way that depends on the
element's tag.  These potentials are counted on labelled pages.  On a new page, messages passed from the leaves to the root and
back give each block's probability, exactly, as the graph is a tree.

Null pages count as empty and give an empty text.  Broken markup is read as far
as it goes: open elements end with the page, stray end tags are passed over.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import exp, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements without end tags, elements whose content is never read text, and elements that stand within a line.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNREAD = frozenset("head title script style template noscript svg iframe object select textarea button".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
# An open paragraph ends where one of these elements begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
# An open head ends where anything but these begins.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
# What blocks of text have in place of a tag.
TEXT = "#text"
SMOOTHING = 0.5
# The lengths of all blocks of a page have no more say than those of this many: they resemble each other, so they are no
# separate witnesses.
VOICES = 6


class Page(HTMLParser):
    """The tree of a page: per node its parent and features; blocks of text are leaves."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.features, self.labels = [-1], [""], [[]], [False]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.unread, self.links, self.text, self.linked, self.in_body = 0, 0, [], 0, False
        self.feed(html)
        self.close()
        self.end_block()

    def add(self, tag: str, features: list[str], label: bool) -> int:
        self.parents.append(self.open[-1][1])
        self.tags.append(tag)
        self.features.append(features)
        self.labels.append(label)
        return len(self.parents) - 1

    def end_block(self) -> None:
        """Make a leaf of the text gathered since the last block."""
        text = " ".join("".join(self.text).split())
        if text:
            words = text.count(" ") + 1
            share = self.linked / len(text)
            features = [f"words {min(6, words.bit_length())}", f"links {0 if not share else 1 if share < 0.5 else 2}", f"sentence {text[-1] in '.!?'}"]
            self.blocks.append((self.add(TEXT, features, self.labels[self.open[-1][1]]), text))
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        while any(name == "head" for name, _ in self.open):
            self.handle_endtag("head")

    def begin_body(self) -> None:
        """Open the body that a page without its tag has all the same."""
        self.end_head()
        if not self.in_body:
            self.handle_starttag("body", [])

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.end_head()
            self.in_body = True
        elif tag not in IN_HEAD and not self.unread or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.begin_body()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH and any(name == "p" for name, _ in self.open):
            self.handle_endtag("p")
        if tag in UNREAD:
            self.unread += 1
        if tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, self.open[-1][1]))
            return
        self.end_block()
        given = dict(attrs)
        named = re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(given.get(a) or "" for a in ("class", "id", "role")))
        label = (self.labels[self.open[-1][1]] or "data-main" in given) and "data-rest" not in given
        self.open.append((tag, self.add(tag, [f"name {n}" for n in sorted({n.lower() for n in named})], label)))

    def handle_endtag(self, tag):
        at = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == tag), 0)
        if not at:
            return
        if any(name not in INLINE for name, _ in self.open[at:]):
            self.end_block()
        for name, _ in self.open[at:]:
            self.unread -= name in UNREAD
            self.links -= name == "a"
        del self.open[at:]

    def handle_data(self, data):
        if data.strip() and (self.open[-1][0] == "head" or not self.unread):
            self.begin_body()
        if not self.unread:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


class ContentModel:
    """Log potentials of features and of parent-child states, from counts on labelled pages.

    ``features`` counts (feature, state), ``follows`` (tag, parent's state, state).
    """

    def __init__(self, features: dict[tuple[str, bool], int], follows: dict[tuple[str, bool, bool], int]):
        totals = Counter()
        for (name, state), n in features.items():
            # Of an element's children each tag counts once; their total is the number of elements, under "in <tag> ".
            if not name.startswith("in ") or name.endswith(" "):
                totals[name.rpartition(" ")[0], state] += n
        self.evidence = {}
        for name in {name for name, _ in features}:
            share = [(features.get((name, s), 0) + SMOOTHING) / (totals[name.rpartition(" ")[0], s] + 2 * SMOOTHING) for s in (False, True)]
            self.evidence[name] = log(share[1] / share[0])
        # A tag's own counts, with those of all elements behind them as one further page.
        every = Counter()
        for (tag, parent, state), n in follows.items():
            every[parent, state] += n if tag != TEXT else 0
        self.usual = self.shares(lambda parent, state: every[parent, state] + SMOOTHING)
        self.follows = {
            tag: self.shares(lambda parent, state, tag=tag: follows.get((tag, parent, state), 0) + (self.usual[parent][state] if tag != TEXT else 0.01))
            for tag in {tag for tag, _, _ in follows}
        }

    @staticmethod
    def shares(count) -> list[list[float]]:
        """For each state of the parent, the shares of a child's two states."""
        return [[count(parent, state) / (count(parent, False) + count(parent, True)) for state in (False, True)] for parent in (False, True)]

    def probabilities(self, page: Page) -> list[float]:
        """Each node's probability of being main text, by sum-product messages over the tree."""
        n = len(page.parents)
        say = min(1.0, VOICES / max(1, len(page.blocks)))
        votes = [(say if tag == TEXT else 1.0) * sum(self.evidence.get(f, 0.0) for f in features) for tag, features in zip(page.tags, page.features)]
        for parent, tag in set(zip(page.parents[1:], page.tags[1:])):
            votes[parent] += self.evidence.get(f"in {page.tags[parent]} {tag}", 0.0)
        weight = [exp(max(-30.0, min(30.0, vote))) for vote in votes]
        edges = [self.follows.get(tag, self.usual) for tag in page.tags]
        # below: a node's own evidence and all from below it; up: its message to the parent's two states.
        below, up = [[1.0, w] for w in weight], [(1.0, 1.0)] * n
        for k in range(n - 1, 0, -1):
            a, b = below[k]
            off, on = edges[k]
            up[k] = (off[0] * a + off[1] * b, on[0] * a + on[1] * b)
            total = up[k][0] + up[k][1]
            up[k] = (up[k][0] / total, up[k][1] / total)
            parent = below[page.parents[k]]
            parent[0] *= up[k][0]
            parent[1] *= up[k][1]
            total = parent[0] + parent[1]
            parent[0], parent[1] = max(parent[0] / total, 1e-200), max(parent[1] / total, 1e-200)
        belief = [(1.0, 0.0)] * n
        for k in range(1, n):
            # The parent's belief without what this node told it.
            parent = belief[page.parents[k]]
            rest = (parent[0] / up[k][0], parent[1] / up[k][1])
            off, on = edges[k]
            a = below[k][0] * (rest[0] * off[0] + rest[1] * on[0])
            b = below[k][1] * (rest[0] * off[1] + rest[1] * on[1])
            belief[k] = (a / (a + b), b / (a + b))
        return [b for _, b in belief]

    def main_text(self, html: str | None) -> str:
        """The blocks of main text in page order, one a line."""
        page = Page(html or "")
        chances = self.probabilities(page)
        return "\n".join(text for node, text in page.blocks if chances[node] >= 0.5)


def fit_content_model(labelled: DataFrame, html: str = "html") -> ContentModel:
    """Count features and parent-child states on pages whose main text is marked by ``data-main``."""

    def count(batches):
        for batch in batches:
            seen = Counter()
            for content in batch[html]:
                page = Page(content)
                for parent, tag, features, label in zip(page.parents[1:], page.tags[1:], page.features[1:], page.labels[1:]):
                    seen.update((f, None, label) for f in features)
                    seen[tag, page.labels[parent], label] += 1
                # What the children's tags say about an element.
                seen.update((f"in {page.tags[k]} {tag}", None, page.labels[k]) for k, tag in set(zip(page.parents[1:], page.tags[1:])))
                seen.update((f"in {tag} ", None, label) for tag, label in zip(page.tags, page.labels))
            yield pd.DataFrame([(*found, n) for found, n in seen.items()], columns=["name", "parent", "main", "count"])

    counted = labelled.select(html).mapInPandas(count, "name string, parent boolean, main boolean, count long")
    rows = counted.groupBy("name", "parent", "main").agg(F.sum("count").alias("count")).collect()
    return ContentModel(
        {(r["name"], r["main"]): r["count"] for r in rows if r["parent"] is None},
        {(r["name"], r["parent"], r["main"]): r["count"] for r in rows if r["parent"] is not None},
    )


def main_text_column(html: Column, model: ContentModel, spark: SparkSession) -> Column:
    """The main text of a column of whole pages."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([shared.value.main_text(page) for page in pages], dtype=object)

    return extract(html)
