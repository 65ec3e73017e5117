"""Corpus operators against brute-force versions and round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import known_language
from guidescope.llm import identifiers, language, mixing, near_duplicates, neighbours, pages, quality, repeated_passages, top_products
from guidescope.llm.bpe import BytePairCodec, checked_tokens, encode_documents, load_codec
from guidescope.llm.labelled_pages import labelled_pages
from guidescope.session import local_session

DOCS = "doc_id long, text string, source string, lang string, score string, size string"


@pytest.fixture(scope="module")
def spark():
    return local_session(cores=4, shuffle_partitions=4)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two "languages": copies, near copies, a very long text, null and empty ones, extra columns."""
    r = random.Random(5)
    kinds = {"aa": "bela nori tamu sike dolo rafi".split(), "bb": "grunt krisp holft stang brekt wulm".split()}

    def text(lang, n):
        return " ".join(r.choice(kinds[lang]) + r.choice(["", "", "x", "en"]) for _ in range(n))

    rows = [(k, text(lang := r.choice(["aa", "bb"]), r.randint(1, 150)), r.choice(["s1", "s2", None]), lang) for k in range(60)]
    base = text("aa", 120)
    rows += [(100 + k, base, "hot", "aa") for k in range(5)]
    rows += [(200 + k, " ".join([*base.split()[: 118 - k], "Changed"]), "hot", "aa") for k in range(5)]
    rows += [(300, None, "s1", None), (301, "", "s1", "aa"), (302, "123 !?", None, None), (303, text("bb", 8000), "s2", "bb"), (304, "Bela nori", "s1", "aa")]
    return spark.createDataFrame([(*row, "own", "own") for row in rows], DOCS)


def rows_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_tokens_equal_the_library_and_decode_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        codec = BytePairCodec(f.read())
    r = random.Random(1)
    parts = ["a", "aa", "the", " ", "  ", "\n", "é", "日本", "\x1c", "\x00", "'ll", "!!", "<|endoftext|>", "😀", "12", "ing", "zz" * 40]
    for text in [*("".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(3000)), "a" * 5000]:
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    encoded = encode_documents(docs, path).collect()
    assert all(r["token_ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids for r in encoded)


def test_checked_tokens_keep_every_row_and_restore_its_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "a", "a", "two  spaces\n", "né 数字 " * 5, "long text " * 60_000, "after it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("restored", F.lit("replaced")).coalesce(1)
    rows = {r["doc_id"]: r for r in checked_tokens(docs, load_codec(spark, path)).collect()}
    assert sorted(rows) == list(range(len(texts))) and all(r["restored"] is True for r in rows.values())
    assert all(rows[k]["token_ids"] == library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts))
    assert checked_tokens(docs.limit(0), load_codec(spark, path)).count() == 0


def test_language_of_held_out_texts(docs):
    model = language.fit_language_model(docs.where("doc_id % 4 != 2"))
    found = language.identify_languages(docs, model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] % 4 == 2 and r["lang"] and r["text"])
    assert {r["doc_id"] for r in found if r["lang_pred"] == language.UNKNOWN} == {300, 301, 302}
    empty = language.identify_languages(docs, language.fit_language_model(docs.where("false")))
    assert {(r["lang_pred"], r["score"]) for r in empty.collect()} == {(language.UNKNOWN, 0.0)}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(k, "aa", f"bela nori {k}") for k in range(3000)] + [(5000, "bb", "grunt krisp")]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, lang string, text string"), rows=20)
    assert model.langs == ["aa", "bb"]
    assert model.predict(["krisp grunt"])["lang_pred"].tolist() == ["bb"]


def test_long_words_are_learned_to_their_end(spark):
    rows = [(1, "aa", "x" * 40 + "bela" * 20), (2, "bb", "x" * 40 + "krog" * 20)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert model.predict(["belabela", "krogkrog"])["lang_pred"].tolist() == ["aa", "bb"]


def test_unlabelled_documents_with_letters_stay(spark, docs):
    kept = known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(rows_of(docs)) - {300, 301, 302}


def test_long_words_are_known_as_words(spark):
    # Two made-up words of the same letters in another order: their pieces tell little, the words all.
    one, other = "ab" * 30 + "c", "ba" * 30 + "c"
    labelled = spark.createDataFrame([(1, "aa", f"{one} x"), (2, "bb", f"{other} x")], "doc_id long, lang string, text string")
    model = language.fit_language_model(labelled)
    assert model.known([one, other, one[1:]]).astype(bool).tolist() == [True, True, False]
    assert model.predict([one, other])["lang_pred"].tolist() == ["aa", "bb"]


def test_mix_reaches_every_target(docs):
    queue = mixing.fair_queue(docs, [5, 2, 1], 1.5).collect()
    words = {k: len(t.split()) for k, t in rows_of(docs).items()}
    taken, by_source, target = Counter(), Counter(), {}
    for r in queue:
        taken[r["doc_id"]] += r["taken"]
        by_source[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(taken[k] <= 2 * n for k, n in words.items())
    assert all(abs(by_source[s] - t) <= 1 for s, t in target.items())
    assert math.isclose(sum(target.values()), 1.5 * sum(words.values()))
    assert mixing.fair_queue(docs.where("false"), [1], 1.5).count() == 0


def test_mix_repeats_rows_of_one_key_once_per_pass(docs):
    row = docs.where("doc_id = 303")
    mixed = mixing.mix_documents(row.union(row), [1], 2.0)
    assert mixed.columns == docs.columns
    assert mixed.count() == 4


def test_similar_groups_equal_all_pairs(docs):
    sets = {}
    for k, text in rows_of(docs).items():
        words = text.lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[k]] == label[k] for k in label):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.similar_groups(docs).collect()}
    assert found == {k: (len(s), label[k]) for k, s in sets.items()}


def test_rows_with_missing_and_repeated_keys_are_told_apart(spark):
    # Made-up texts and addresses.
    texts = {None: ["one two three a@b.de", "four five six"], 7: ["copy of a text c@d.de"] * 3 + ["some other words"]}
    docs = spark.createDataFrame([(k, t, "s") for k, own in texts.items() for t in own], "doc_id long, text string, source string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter((k, t) for k, own in texts.items() for t in set(own))
    masked = identifiers.mask_identifiers(kept)
    expected = ["copy of a text [email]", "four five six", "one two three [email]", "some other words"]
    assert sorted(r["text"] for r in masked.collect()) == expected
    assert sorted(r["text"] for r in mixing.mix_documents(masked, [1], 1.0).collect()) == expected


def test_identifiers_by_format_and_by_their_context(spark):
    # Made-up numbers and addresses.
    lines = [f"please call me at +1 (555) 010-{1000 + k} soon" for k in range(8)] + ["please call me at 5550107777 soon", "in the year 5550108888", None, "", "a_b@c.de_f@g.hi 1.2.3.256 10.0.0.1"]
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    spans = {(r["doc_id"], r["kind"], lines[r["doc_id"]][r["start"] : r["end"]], r["seed"]) for r in found}
    assert {s for s in spans if s[0] >= 8} == {(8, "phone", "5550107777", False), (12, "email", "a_b@c.de", True), (12, "email", "_f@g.hi", True), (12, "ip", "10.0.0.1", True)}
    assert sum(s[3] for s in spans if s[0] < 8) == 8


def test_numbers_written_in_groups_are_found_whole(spark):
    # Made-up numbers; the card in ``odd`` has a wrong last digit.
    lines = [f"please call me at +1 (555) 010-{1000 + k} soon" for k in range(30)]
    lines += [f"paid with card 4111 1111 1111 {n}, thanks" for n in range(1000, 1300) if identifiers.passes_luhn(f"411111111111{n}")]
    odd = ["call me at (555) 010-7777.", "call me at 555 010 7778 (work)", "paid with card 4111-1111 1111 1112", "in 2019, 12 people and 10.0.0.1 5550107777"]
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate([*odd, *lines])), "doc_id long, text string")).collect()
    spans = {(r["kind"], odd[r["doc_id"]][r["start"] : r["end"]], r["seed"]) for r in found if r["doc_id"] < len(odd)}
    numbers = [("phone", "(555) 010-7777"), ("phone", "555 010 7778"), ("card", "4111-1111 1111 1112")]
    assert spans == {*((*n, False) for n in numbers), ("ip", "10.0.0.1", True)}


def test_found_numbers_make_further_contexts_trusted(spark):
    # Made-up numbers.
    local = [f"555 010 {2000 + k}" for k in range(6)]
    lines = [f"please call me at +1 (555) 010-{1000 + k} soon" for k in range(24)] + [f"please call me at {n} soon" for n in local]
    lines += [f"or by text message {n}" for n in [*local, "555 010 3000"]]
    # Under half of these are phone numbers by format.
    lines += [f"the order number +1 (555) 010-{4000 + k}" for k in range(8)] + [f"the order number 700 100 {5000 + k}" for k in range(11)]
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).where("not seed")
    assert {r["doc_id"] for r in found.collect()} == set(range(24, 24 + 6 + 7))


def test_repeated_passages_equal_brute_force(docs):
    length = 60
    texts = {k: t.encode() for k, t in rows_of(docs).items()}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for r in repeated_passages.with_repeated_spans(docs, length).collect():
        text, covered = texts[r["doc_id"]], set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered.update(range(i, i + length))
        assert {i for a, b in repeated_passages.merged(r["spans"] or []) for i in range(a, b)} == covered


@pytest.mark.parametrize("search, scaled", [(neighbours.nearest, False), (top_products.top_products, True)])
def test_vector_searches_equal_all_products(spark, search, scaled):
    rng = np.random.default_rng(2)
    rows = [(k, [float(x) for x in rng.normal(size=8)]) for k in range(300)]
    rows += [(300 + k, rows[0][1]) for k in range(40)] + [(400, None), (401, [math.nan] * 8), (402, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = search(vectors, F.col("vec_id") % 20 == 0, 5, *([16] if scaled else []))
    usable = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in vectors.where("vec_id < 400").collect()}
    usable = {k: np.floor(v * 16) if scaled else v for k, v in usable.items()}
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    for q in [k for k in usable if k % 20 == 0]:
        best = sorted((-(usable[q] * v).sum(), k) for k, v in usable.items() if k != q)[:5]
        assert [got[q, i + 1][0] for i in range(5)] == [k for _, k in best]
        assert np.allclose([got[q, i + 1][1] for i in range(5)], [-s for s, _ in best])


def test_quality_rules_find_repetitive_texts(spark):
    r = random.Random(3)
    rows = [(k, " ".join(r.choice("abcdefgh") * r.randint(2, 9) for _ in range(40)) if k % 3 else "spam " * 40, int(k % 3 > 0)) for k in range(240)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, good int")
    rules = quality.fit_rules(table, table.where("doc_id % 5 != 0"), "good")
    scored = quality.score_quality(table, rules).where("doc_id < 900 and doc_id % 5 = 0").collect()
    assert all((row["score"] > 0.5) == bool(row["good"]) for row in scored)
    assert quality.score_quality(table, rules).where("score is null or score < 0 or score > 1").count() == 0


@pytest.fixture(scope="module")
def page_model(spark):
    return pages.fit_content_model(spark.createDataFrame([(p,) for p in labelled_pages()], "html string"))


def test_main_text_of_pages(page_model):
    model = page_model
    page = '<body><nav><a href="/">Home</a></nav><article><h1>Tea &amp; milk</h1><p>' + "A long line\n of text. " * 20 + "<br><p>End</article><footer>&copy; 2020"
    assert model.main_text(page) == "Tea & milk\n" + " ".join(["A long line of text."] * 20) + "\nEnd"
    for start in ("<body><article><p>", "<article><p>", ""):
        assert model.main_text("<html><head><meta charset=utf-8><title>Tea</title>" + start + "A long line of text. " * 20) == " ".join(["A long line of text."] * 20)
    assert [model.main_text(p) for p in (None, "", "<", "</p></div>", "<script>x</script>")][0:2] == ["", ""]
    assert re.search("word", model.main_text(labelled_pages(1)[0]))


LINE = " ".join(["A long line of text with many words in it."] * 6)
WANTED = f'<p>{LINE}</p><p>Short.</p><ul><li>one</li><li><a href="/">two</a></li></ul><p><a href="/x">See more</a></p>'


@pytest.mark.parametrize("body", [
    # Adverts, forms, footers and comments inside the article, and a long discussion after it.
    f'<article><h1>T</h1>{WANTED}<div class="ad"><p>Buy now.</p></div><form><p>{LINE}</p></form><footer>By me</footer>'
    f'<div class="comments"><div class="comment"><p>{LINE}</p></div></div></article><section id="comments">{f"<div><p>{LINE}</p></div>" * 40}</section>',
    # Containers within containers, and comments that are articles themselves.
    f'<div id="page" class="site"><header id="masthead"><a href="/">Site</a></header><div id="content"><main id="primary"><article class="post-12">'
    f'<header class="entry-header"><h1>T</h1></header><div class="entry-content">{WANTED}</div><footer class="entry-footer">Posted in x</footer></article>'
    f'<div id="comments" class="comments-area"><ol class="comment-list"><li><article class="comment-body"><p>{LINE}</p></article></li></ol></div></main></div>'
    f'<aside id="secondary" class="widget-area">{LINE}</aside></div>',
    # No container at all.
    f'<div class="menu"><a href="/">a</a></div><h1>T</h1>{WANTED}<div class="footer">c</div>',
    # Class words written together.
    f'<div class="storyWrap"><div class="storyText"><h1>T</h1>{WANTED}<div class="advertBox">x y</div></div>'
    f'<div class="shareBar"><a href="/">t</a></div><div class="userComments"><p>{LINE}</p></div></div>',
])
def test_main_text_of_layouts_outside_the_training(page_model, body):
    assert page_model.main_text(f"<html><head><title>x</title></head><body>{body}</body></html>") == f"T\n{LINE}\nShort.\none\ntwo\nSee more"


def test_main_text_of_other_made_up_pages(page_model):
    right = []
    for content in labelled_pages(300, seed=9):
        page = pages.Page(content)
        chances = page_model.probabilities(page)
        right += [(chances[node] >= 0.5) == page.labels[node] for node, _ in page.blocks]
    assert np.mean(right) >= 0.98
