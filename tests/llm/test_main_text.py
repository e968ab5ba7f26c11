"""The main text of invented web pages, and the minimum cut against all labellings of small graphs."""

from __future__ import annotations

import itertools
import random

from fleetlens.llm.main_text import fit_block_model, main_text
from fleetlens.llm.minimum_cut import labelled
from fleetlens.llm.page_blocks import blocks_of

LONG = "The river rose again in the night, and by the morning the lower road could not be used by anyone."

MARKED = f"""<!DOCTYPE html><html class="no-js"><head><title>Flood</title><style>p {{ color: red }}</style></head>
<body class="has-sidebar"><div id="cookie-notice"><p>{LONG}</p></div>
<header class="site-header"><h2>Daily News</h2><nav><ul><li><a href="/">Home</a><li><a href="/w">Weather</a></ul></nav></header>
<div class="content-sidebar-wrap"><main><article class="post"><header><h1>Flood &amp; rain</h1></header>
<p>First  line<br>goes
on&nbsp;here.<p>A <b>bold</b>word and a &lt;tag&gt;.
<div class="ad">{LONG}</div><script>document.write("<p>written</p>");</script><ul><li>One thing<li>Another thing</ul>
<form><label>Mail</label><button>Subscribe now</button></form><table><tr><td>cell a<td>cell b</table>
<p>{LONG}</p><footer>Filed under weather</footer></article>
<section id="comments"><article class="comment"><p>{LONG}</p></article></section></main>
<aside><p>{LONG}</p></aside></div><footer><p>{LONG}</p></footer></body></html>"""

MARKED_TEXT = "\n".join(
    ["Flood & rain", "First line goes on here.", "A boldword and a <tag>.", "One thing", "Another thing", "cell a", "cell b", LONG]
)

UNMARKED = (
    "<table><tr><td><a href=a>Home</a> <a href=b>News</a> <a href=c>Sport</a></td></tr></table><div>"
    + f"<p>{LONG}</p>" * 3 + f"<p>It fell.</p><p>{LONG}</p></div><div><a href=d>Terms</a></div><div><a href=e>Privacy</a></div>"
)
UNMARKED_TEXT = "\n".join([LONG] * 3 + ["It fell.", LONG])


def test_main_text_of_invented_pages(spark):
    rows = [
        (1, "u", MARKED, "clash"), (2, "u", UNMARKED, "clash"), (3, None, None, None), (4, "u", "", ""), (None, "u", "<p", "x"), (5, "u", LONG, "x"),
        (6, "u", f"<article><p title=\"never closed>{LONG}</p><p>{LONG}</p>", "x"), (6, "u", f"<article><p>{LONG}<!-- open <p>more</p>", "x"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    model = fit_block_model(pages)
    got = main_text(pages, model).collect()
    assert all(r.n_chars == len(r.text) for r in got)
    texts = [(r.page_id, r.text) for r in got]
    assert texts[:6] == [(1, MARKED_TEXT), (2, UNMARKED_TEXT), (3, ""), (4, ""), (None, ""), (5, LONG)]
    assert texts[6] == (6, f"{LONG}\n{LONG}") and texts[7] == (6, LONG)
    assert main_text(pages.limit(0), fit_block_model(pages.limit(0))).count() == 0


def test_deep_and_unclosed_markup_is_read_in_linear_time():
    page = "<article>" + "<div><b>" * 50_000 + LONG + "</i></section>" * 50_000
    assert [b.text for b in blocks_of(page)] == [LONG]


def test_cut_equals_the_best_of_all_labellings():
    draw = random.Random(1)
    for _ in range(1500):
        n = draw.randrange(1, 9)
        scores = [draw.randrange(-5, 6) for _ in range(n)]
        edges = [(draw.randrange(n), draw.randrange(n), draw.randrange(4)) for _ in range(draw.randrange(14))]

        def cost(labels: tuple[bool, ...]) -> tuple[int, int]:
            against = sum(abs(s) for s, positive in zip(scores, labels) if s and positive != (s > 0))
            return against + sum(w for a, b, w in edges if labels[a] != labels[b]), -sum(labels)

        assert labelled(scores, edges) == list(min(itertools.product([True, False], repeat=n), key=cost))


def test_cut_of_a_long_page():
    """Ambiguous nodes only, so nothing is decided before the flow."""
    draw = random.Random(2)
    n = 20_000
    labels = labelled([draw.randrange(-150, 151) for _ in range(n)], [(i, i + 1, 100) for i in range(n - 1)])
    assert len(labels) == n
