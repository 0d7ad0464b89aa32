"""Main text of pages written for the test, and cuts against trying every labelling."""

from __future__ import annotations

import itertools
import random

import pytest

from tierline.llm.html_extraction import extract_text, main_text, minimum_cut


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randrange(1, 9)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.uniform(0, 2)) for _ in range(2 * n if n > 1 else 0)]

        def cost(labels):
            return sum(-g for g, x in zip(gains, labels) if x) + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert cost(minimum_cut(gains, edges)) == pytest.approx(best)


ARTICLE = "<h1>A title &amp; more</h1><p>First   paragraph with <a href=x>a link</a>,\n and a comma.</p><p><b>Bold start.<br><p>Unclosed one &lt;here&gt;.</p>"
WANTED = "A title & more\nFirst paragraph with a link, and a comma.\nBold start.\nUnclosed one <here>."


@pytest.mark.parametrize(
    "page",
    [
        f"<body><nav><ul><li><a href=/>Home</a></li></ul></nav><article>{ARTICLE}</article><footer>&copy; us.</footer></body>",
        f"<body class='has-sidebar'><header><h2>Site name.</h2></header><main>{ARTICLE}<div class='ad'>Buy this now, it is the best there is.</div></main>"
        "<aside><p>A long sidebar text that nobody asked for, with words.</p></aside>",
        f"<article><header>{ARTICLE}</header><form><label>Your mail</label><button>Go</button></form>"
        "<section id='comments'><article><p>I agree with every word of this fine article.</p></article></section></article>",
        f"<div class='cookie-notice'><p>We use cookies to make this site better for you.</p></div><article>{ARTICLE}"
        "<script>if (a < b) document.write('<p>no</p>')</script><style>p {}</style><!-- <p>no</p> --></article>",
        f"<html><head><title>Site</title><meta charset=utf-8><body><nav><a href=/>Home</a></nav><article>{ARTICLE}</article></body></html>",
        f"<body><form id='page'><nav><a href=/>Home</a></nav><article>{ARTICLE}</article><footer>&copy; us.</footer></form></body>",
        f"<div class='sidebar-right'><article>{ARTICLE}</article><aside>Read this too, it is very good.</aside></div>",
        f"<article>{ARTICLE}<div class='ad'>{'Buy this now, it is the best there is. ' * 20}</div></article>",
    ],
)
def test_article_without_boilerplate(page):
    assert main_text(page) == WANTED


def test_page_without_semantic_tags():
    body = "".join(f"<p>This is sentence number {i} of a long text about nothing much at all.</p>" for i in range(5))
    page = f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><div>{body}</div><div><a href=3>Imprint</a></div>"
    assert main_text(page).count("\n") == 4 and "Imprint" not in main_text(page)


def test_short_blocks_without_semantic_tags():
    body = "<h1>Opening hours</h1><p>Monday</p><ul><li>Nine to five</li><li>Closed at noon</li></ul><table><tr><td>Sunday<td>Closed</table>"
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><div>{body}</div><div class=footer>Some firm</div>"
    assert main_text(page) == "Opening hours\nMonday\nNine to five\nClosed at noon\nSunday\nClosed"


def test_odd_pages_and_extra_columns(spark):
    deep = "<div>" * 3000 + "text" + "<p>word " * 3000
    rows = [(1, None, "a"), (2, "", "b"), (None, "<p", "c"), (3, deep, None), (3, "<article>x</article>", "d")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_text(df).collect()
    assert len(got) == 5 and got[0].text == got[1].text == "" and got[4].text == "x"
    assert extract_text(df.limit(0)).collect() == []
