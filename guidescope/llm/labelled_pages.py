"""Made-up pages with their main text marked, to train the extraction on.

Every page is put together by a seeded choice: a container for the main text,
wanted parts of all lengths in it, and unwanted parts (adverts, forms, comments,
menus, ...) before, inside and after it.  ``data-main`` marks an element as main
text with all below it; ``data-rest`` marks what does not belong to it inside.
{s} stands for a short phrase, {t} for a sentence and {p} for a paragraph.
"""

from __future__ import annotations

import random
import re

LENGTHS = {"s": (1, 5), "t": (5, 25), "p": (20, 150)}

LINKS = '<ul><li><a href="/">{s}</a></li><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li></ul>'

WANTED = [
    "{p}", "<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p>", "<p>{t}</p>", "<p>{t}</p>", "<p>{s}</p>", "<h2>{s}</h2>", "<h3>{t}</h3>",
    '<p>{s} <a href="/c">{s}</a></p>', '<p><a href="/d">{t}</a></p>', '<p>{t} <a href="/e">{s}</a> {t}</p>',
    "<ul><li>{s}</li><li>{s}</li><li>{t}</li></ul>", "<ol><li>{t}</li><li><p>{t}</p></li></ol>", LINKS,
    "<table><tr><th>{s}</th><td>{s}</td></tr><tr><th>{s}</th><td>{t}</td></tr></table>", "<pre>{t}</pre>",
    "<blockquote>{t}</blockquote>", "<blockquote><p>{p}</p></blockquote>", "<figure><figcaption>{s}</figcaption></figure>",
    "<dl><dt>{s}</dt><dd>{t}</dd></dl>", "<div>{p}</div>", "<div><p>{p}</p><p>{s}</p></div>", "<section><h2>{s}</h2><p>{p}</p></section>",
]

UNWANTED = [
    "{s}", "{s}", "{t}", "{t}", "<p>{s}</p>", "<p>{t}</p>", "<p>{t}</p>", "<p>{p}</p><p>{t}</p>", LINKS, LINKS, LINKS, "<h3>{s}</h3>" + LINKS, "<h2>{s}</h2><p>{t}</p>",
    '<a href="/f">{s}</a> <a href="/g">{s}</a>', "<ul><li><p>{t}</p></li><li><p>{t}</p></li></ul>", "<label>{s}</label><div>{t}</div>",
]

# Elements that are no main text by themselves, and class words that say so of others.
UNWANTED_TAGS = ["nav", "aside", "footer", "form"]
UNWANTED_NAMES = (
    "ad ads advert advertisement sponsor sponsored promo promotion banner menu nav navigation navbar breadcrumb breadcrumbs masthead header topbar "
    "footer copyright legal sidebar widget cookie cookies consent notice popup modal alert comment comments reply replies discussion respond "
    "share sharing social related recommended trending popular newsletter subscribe subscription signup login search form pagination pager"
).split()
COMMENT_NAMES = ["comments", "comment list", "discussion", "replies", "respond"]

MAIN_TAGS = ["article", "article", "main"]
MAIN_NAMES = "article content main post entry body story text page prose markdown document".split()
NEUTRAL_NAMES = ["", "", "page", "main", "content", "wrapper", "container", "site", "layout", "row", "inner", "column", "section", "block"]


def element(tag: str, names: str, content: str, mark: str = "") -> str:
    """An element with its class words, if any, and a mark for the training."""
    named = f' class="{names}"' if names else ""
    return f"<{tag}{named}{mark}>{content}</{tag}>"


def unwanted_part(r: random.Random, mark: str = "") -> str:
    """A part that is no main text, told by its tag or by its class words."""
    if r.random() < 0.1:
        # Comments that are articles of their own say so in their class.
        tag, names = r.choice([("div", ""), ("li", ""), ("div", "comment"), ("div", "comment body"), ("div", "reply"), ("li", "comment"), ("article", "comment")])
        texts = r.choices(["<p>{t}</p>", "<p>{t}</p>", "<p>{p}</p>"], k=r.choice([1, 2, 4, 8, 30] if tag != "article" else [1, 2, 4]))
        comments = "".join(element(tag, names, text) for text in texts)
        return element(r.choice(["div", "section"]), r.choice(COMMENT_NAMES), "<h2>{s}</h2>" + comments, mark)
    content = r.choice(UNWANTED)
    if r.random() < 0.4:
        return element(r.choice(UNWANTED_TAGS), r.choice(["", r.choice(UNWANTED_NAMES)]), content, mark)
    # Words of the main text's containers also stand before others, as in "post comments".
    names = r.choice(["", "", r.choice(MAIN_NAMES) + " "]) + r.choice(UNWANTED_NAMES)
    return element(r.choice(["div", "div", "div", "section"]), names, content, mark)


def site_header(r: random.Random) -> str:
    """The header of a whole site: its name, and often a menu."""
    name = r.choice(['<a href="/">{s}</a>', "<h1>{s}</h1>", "<p>{s}</p>", '<h1><a href="/">{s}</a></h1><p>{t}</p>'])
    return element("header", r.choice(["", "", "masthead", "site header", "header"]), name + r.choice(["", LINKS, element("nav", "", LINKS)]))


def main_part(r: random.Random) -> str:
    """The main text in its container, with unwanted parts among its own."""
    title = r.choice(["<h1>{s}</h1>", "<h1>{t}</h1>", "", element("header", r.choice(["", "header", r.choice(MAIN_NAMES) + " header"]), "<h1>{s}</h1>")])
    parts = [r.choice(WANTED) for _ in range(r.randint(2, 15))]
    for _ in range(r.choice([0, 0, 1, 2, 3, 5])):
        parts.insert(r.randint(0, len(parts)), unwanted_part(r, " data-rest"))
    content = title + "".join(parts)
    if r.random() < 0.2:
        content = element("div", r.choice(NEUTRAL_NAMES + MAIN_NAMES), content)
    return content


def labelled_page(r: random.Random) -> str:
    """A page with {s}, {t} and {p} where its texts go."""
    before = [unwanted_part(r) for _ in range(r.randint(0, 4))]
    if r.random() < 0.5:
        before.insert(0, site_header(r))
    after = [unwanted_part(r) for _ in range(r.randint(0, 4))]
    content, kind = main_part(r), r.random()
    if kind < 0.2:
        # The main text stands in the body itself.
        rest = [[part.replace(">", " data-rest>", 1) for part in parts] for parts in (before, after)]
        return f"<body data-main>{''.join(rest[0])}{content}{''.join(rest[1])}</body>"
    if kind < 0.6:
        main = element(r.choice(MAIN_TAGS), r.choice(["", "", r.choice(MAIN_NAMES)]), content, " data-main")
    else:
        main = element(r.choice(["div", "div", "section"]), " ".join(r.sample(MAIN_NAMES, r.randint(1, 2))), content, " data-main")
    page = "".join([*before, main, *after])
    for _ in range(r.choice([0, 0, 1, 2])):
        page = element("div", r.choice(NEUTRAL_NAMES), page)
    return f"<body>{page}</body>"


def labelled_pages(pages: int = 600, seed: int = 0) -> list[str]:
    """Made-up pages; the same for the same seed."""
    r = random.Random(seed)

    def words(match: re.Match) -> str:
        text = " ".join(["word"] * r.randint(*LENGTHS[match[1]]))
        return text if match[1] == "s" else text + "."

    return [f"<html><head><title>page</title></head>{re.sub('{([stp])}', words, labelled_page(r))}</html>" for _ in range(pages)]
