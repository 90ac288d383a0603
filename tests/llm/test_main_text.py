"""Main text of made-up pages, and the cut against all labellings."""

import itertools
import random

from platewise.llm.main_text import extract_main_text, main_text, minimum_cut

PROSE = ["The kitchen opens at seven and the first orders leave soon after that.",
         "Drivers wait by the back door, where the bags are sorted by district.", "It works."]
PARAGRAPHS = "".join(f"<p>{text}" for text in PROSE)
AROUND = ("<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>"
          "<nav><ul><li><a href=/a>Home</a><li><a href=/b>Menu</a></ul></nav><div class='cookie-notice'>We use cookies to "
          "make this site work as you expect it to.</div>%s<aside><p>Also read this other story of ours today.</p></aside>"
          "<form><label>Your mail</label><button>Go</button></form><div id='comments'><article class='comment'><p>I liked "
          "this article a lot, thank you for writing it.</p></article></div><script>var a='</p>';</script>"
          "<footer>&copy; 2024 All rights reserved.</footer></body></html>")


def test_pages_with_different_markup():
    for body in (f"<article><h1>Night &amp; day</h1>{PARAGRAPHS}</article>",
                 f"<main><div><h1>Night &amp; day</h1>{PARAGRAPHS}</div></main>",
                 f"<div class='post-content'><h1>Night &#38; day</h1>{PARAGRAPHS}</div>",
                 f"<div><h1>Night\n &amp;  <b>day</b></h1>{PARAGRAPHS}</div>",
                 f"<article><h1>Night &amp; day</h1><div class='ad'>Buy one now, get one more for free.</div>"
                 f"{PARAGRAPHS}</article>"):
        assert main_text(AROUND % body).split("\n") == ["Night & day", *PROSE], body


def test_head_without_end_tag():
    for start in ("<body>", "<div>", "<p>", "<svg/>", ""):
        page = f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>\n{start}{PROSE[0]}"
        assert main_text(page) == PROSE[0], start
    assert main_text(f"<head><noscript><p>{PROSE[1]}</p></noscript><body><p>{PROSE[0]}") == PROSE[0]


def test_self_closed_drawings_and_formulas():
    for drawing in ("<svg/>", "<math/>", "<svg><svg/><path d='M0'/></svg>", "<svg><title/><g><text>Logo</text></g></svg>"):
        assert main_text(f"<article><p>{drawing}{PROSE[0]}</p><p>{PROSE[1]}</p></article>").split("\n") == PROSE[:2], drawing


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        size = rng.randint(1, 8)
        scores = [rng.choice([-3, -1, 1, 2, 0.5, -0.25]) for _ in range(size)]
        edges = [(a, b, rng.choice([0.25, 1, 2])) for a, b in itertools.combinations(range(size), 2) if rng.random() < 0.5]

        def cost(kept, scores=scores, edges=edges):
            return (sum(abs(s) for s, k in zip(scores, kept, strict=True) if (s > 0) != k)
                    + sum(w for a, b, w in edges if kept[a] != kept[b]))
        best = min(map(cost, itertools.product([True, False], repeat=size)))
        assert abs(cost(minimum_cut(scores, edges)) - best) < 1e-6


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert main_text("<div>" * 3000 + PROSE[0] + "</p></div>") == PROSE[0]
    rows = [(1, None, "old"), (1, None, "old"), (None, f"<p>{PROSE[0]}</p>", "old")]
    pages = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert sorted((r.page_id or 0, r.text) for r in pages.collect()) == [(0, PROSE[0]), (1, ""), (1, "")]
