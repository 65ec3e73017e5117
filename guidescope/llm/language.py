"""Language identification: known words first, then ever shorter character n-grams.

Each language has log frequencies for all words and n-grams of its labelled texts.
A word known to any language scores by those; an unseen word scores by its
characters, taking at every position the longest n-gram that any language knows.
Words are stored as 64-bit hashes, so long ones take no more room than others.  A text's language is
the one with the largest sum over all its words.

Null texts and texts without letters are ``und`` with score 0.  Ties go to the
first language in alphabetical order.  Without a labelled row every text is
``und``.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")

# The model is fitted on about this many labelled rows of each language, chosen by a hash; on all where there are fewer.
TRAINING_ROWS = 5_000
LONGEST_GRAM = 4
# Scores of unseen words kept per Python worker; emptied when full.
CACHED_WORDS = 300_000
# Unseen words that are longer are read piece by piece, so that what is kept of them stays small.
MOST_CHARS = 40


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def pieces(word: str) -> list[str]:
    """A long word in pieces of ``MOST_CHARS`` letters."""
    return [word[i : i + MOST_CHARS] for i in range(0, len(word), MOST_CHARS)]


def word_hashes(words) -> np.ndarray:
    """64-bit hashes of a sized collection of words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def letter_counts(labelled: DataFrame, lang: str, text: str) -> DataFrame:
    """(lang, n, word, gram, count): the words (n = 0), as hashes, and the character n-grams of all labelled texts."""

    def count(batches):
        for batch in batches:
            for name, texts in batch.groupby(lang)[text]:
                words = Counter()
                for t in texts:
                    words.update(LETTERS.findall(t.lower()))
                yield pd.DataFrame({"lang": name, "n": 0, "word": word_hashes(words), "gram": "", "count": list(words.values())})
                parts = Counter()
                for w, c in words.items():
                    for part in pieces(w):
                        parts[part] += c
                for n in range(1, LONGEST_GRAM + 1):
                    of_n = Counter()
                    for w, c in parts.items():
                        for g in grams(w, n):
                            of_n[g] += c
                    yield pd.DataFrame({"lang": name, "n": n, "word": 0, "gram": list(of_n), "count": list(of_n.values())})

    counted = labelled.select(lang, text).mapInPandas(count, "lang string, n int, word long, gram string, count long")
    return counted.groupBy("lang", "n", "word", "gram").agg(F.sum("count").alias("count"))


class LanguageModel:
    """Per-language log frequencies of words and n-grams, and the scoring of texts."""

    def __init__(self, counts: pa.Table):
        """From the rows of ``letter_counts``, of which a large model has millions."""
        self.langs = sorted(pc.unique(counts["lang"]).to_pylist())
        lang = pc.index_in(counts["lang"], pa.array(self.langs, pa.string())).to_numpy()
        length, count = counts["n"].to_numpy(), counts["count"].to_numpy()
        # Row 0 scores nothing; words and n-grams point to the rows of one table.
        self.words, self.first_word = np.zeros(0, dtype=np.int64), 1
        self.grams: dict[str, int] = {}
        scores = [np.zeros((1, len(self.langs)))]
        for n in range(LONGEST_GRAM + 1):
            rows = np.flatnonzero(length == n)
            if n:
                grams = counts["gram"].take(rows).combine_chunks().dictionary_encode()
                at_row, row = sum(map(len, scores)), grams.indices.to_numpy()
                self.grams.update((g, at_row + k) for k, g in enumerate(grams.dictionary.to_pylist()))
                names = len(grams.dictionary)
            else:
                self.words, row = np.unique(counts["word"].to_numpy()[rows], return_inverse=True)
                names = len(self.words)
            table = np.full((names, len(self.langs)), 0.5)
            table[row, lang[rows]] += count[rows]
            table = np.log(table / table.sum(axis=0)) if len(table) else table
            # N-grams of length n overlap n times.
            scores.append(table / max(1, n))
        self.scores = np.concatenate(scores)
        self.forget()

    def forget(self) -> None:
        self.row_of: dict[str, int] = {}
        self.rows = np.zeros((0, len(self.langs)))

    def known(self, words: list[str]) -> np.ndarray:
        """The score rows of words, 0 for unseen ones."""
        hashes = word_hashes(words)
        at = np.searchsorted(self.words, hashes)
        found = self.words[np.minimum(at, len(self.words) - 1)] == hashes
        return np.where(found, at + self.first_word, 0)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log frequencies of words in each language, unseen ones backing off to their n-grams."""
        rows, starts, grams = [], [], self.grams
        for word, row in zip(words, self.known(words).tolist()):
            starts.append(len(rows))
            rows.append(row)
            if not rows[-1]:
                marked = f"<{word}>"
                for i in range(len(marked) - 1):
                    for end in range(i + LONGEST_GRAM, i, -1):
                        row = grams.get(marked[i:end])
                        if row is not None:
                            rows.append(row)
                            break
        return np.add.reduceat(self.scores[rows], starts) if words else self.scores[:0]

    def predict(self, texts) -> pd.DataFrame:
        """``lang_pred`` and ``score`` (the language's posterior probability) of whole texts."""
        out = []
        for text in texts:
            words = LETTERS.findall(text.lower()) if isinstance(text, str) else []
            if not words or not self.langs:
                out.append((UNKNOWN, 0.0))
                continue
            if len(self.row_of) > CACHED_WORDS:
                self.forget()
            new = list(set(words).difference(self.row_of))
            long = [w for w in new if len(w) > MOST_CHARS]
            unseen = {w for w, row in zip(long, self.known(long).tolist()) if not row} if long else ()
            if unseen:
                words = [part for w in words for part in (pieces(w) if w in unseen else [w])]
                new = list(set(words).difference(self.row_of))
            if new:
                self.grow(new)
            at = np.fromiter(map(self.row_of.__getitem__, words), dtype=np.int64, count=len(words))
            total = self.rows[at].sum(axis=0)
            best = int(total.argmax())
            out.append((self.langs[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    def grow(self, words: list[str]) -> None:
        """Score new words and keep their rows; the table doubles when it is full."""
        at = len(self.row_of)
        if at + len(words) > len(self.rows):
            wider = np.zeros((2 * (at + len(words)), len(self.langs)))
            wider[:at] = self.rows[:at]
            self.rows = wider
        self.rows[at : at + len(words)] = self.word_scores(words)
        self.row_of.update(zip(words, range(at, at + len(words))))


def fit_language_model(labelled: DataFrame, key: str = "doc_id", lang: str = "lang", text: str = "text", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``rows`` labelled texts of each language; rows without a language or a text are left out."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, lang, text)
    sizes = usable.groupBy(F.col(lang).alias("__lang")).agg(F.count("*").alias("__rows"))
    # The text tells rows apart whose keys are missing.
    place = F.pmod(F.xxhash64(key, text), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = usable.join(F.broadcast(sizes), F.col(lang) == F.col("__lang")).where(place * F.col("__rows") < rows)
    return LanguageModel(letter_counts(sample, lang, text).toArrow())


def language_column(text: Column, model) -> Column:
    """Struct of ``lang_pred`` and ``score`` of a text column, by a broadcast model."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.value.predict(texts)

    return predict(text)


def has_letters(text: Column) -> Column:
    """Whether a text has letters, without which no language can be told."""

    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([isinstance(t, str) and LETTERS.search(t) is not None for t in texts], dtype=bool)

    return search(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = docs.withColumn("__language", language_column(F.col("text"), shared))
    return found.withColumns({"lang_pred": F.col("__language.lang_pred"), "score": F.col("__language.score")}).drop("__language")
