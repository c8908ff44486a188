"""Main text of made-up pages."""

import itertools
import random

from tabulon.llm.main_text import best_run, extract, learn_weights, main_text

MENU = "<nav><ul>" + "".join(f'<li><a href="/{i}">item {i}</a></li>' for i in range(6)) + "</ul></nav>"


def page(article, labelled=True):
    a, b = ("<article>", "</article>") if labelled else ("<div>", "</div>")
    return f'<html><head><title>t x</title><script>var a="</p>";</script></head><body>{MENU}<!-- <p>no</p> --><div class="ad">Buy these ten things now or never again</div>{a}{article}{b}<footer>&copy; a site and its long closing line</footer></body></html>'


def test_best_run_equals_trying_all():
    draw = random.Random(1)
    for _ in range(200):
        values = [float(draw.randint(-5, 5)) for _ in range(12)]
        a, b = best_run(values)
        assert sum(values[a:b]) == max(0, *(sum(values[i:j]) for i, j in itertools.combinations(range(13), 2)))


def test_article_without_the_rest():
    draw = random.Random(2)
    weights = learn_weights([page("<h1>Name</h1>" + "".join(f"<p><b>a<br>b</b> {'word ' * draw.randint(1, 60)}</p>" for _ in range(draw.randint(1, 9)))) for _ in range(60)])
    body = '<h1>A &amp; B</h1><p><b>One\n  two<br>three</b><p>caf&eacute;</p><form>Name <input></form><div class="comments"><div>x</div>nice</div><p>End.</p>'
    assert main_text(page(body), weights) == "A & B\nOne two three\ncafé\nEnd."
    assert main_text(page("<p>Hi</p>"), weights) == "Hi"
    long = "word " * 400
    assert main_text(page(f"<p>{long}</p><p>{long}</p>", labelled=False), weights) == f"{long.strip()}\n{long.strip()}"


def test_scan_leaves_out_what_no_list_names_and_keeps_short_blocks():
    weights = learn_weights([page("<h1>Name</h1>" + f"<p>{'word ' * n}</p>" * 2) for n in range(3, 60)])
    items = "<ul>" + "".join(f"<li>item {i}</li>" for i in range(5)) + "</ul>"
    table = "<table>" + "".join(f"<tr><td>{i}</td><td>b</td></tr>" for i in range(9)) + "</table>"
    cells = "\n".join(f"{i}\nb" for i in range(9))
    kept = {
        f"<p>One two three</p>{items}": "One two three\n" + "\n".join(f"item {i}" for i in range(5)),
        f"<p>One two</p>{table}<p>The end.</p>": f"One two\n{cells}\nThe end.",
        "<blockquote>Well said</blockquote><pre>x = 1</pre>": "Well said\nx = 1",
        '<p class="a"">A stray quote</p>': "A stray quote",
        "<div>Short one</div><div>Short two</div>": "Short one\nShort two",
    }
    for body, expected in kept.items():
        whole = f'<body>{MENU}<article>{body}</article><div class="partner-box">Buy our goods today</div></body>'
        assert main_text(whole, weights) == expected
        assert main_text(whole, {}) == f"{expected}\nBuy our goods today"
        assert main_text(f"<body>{MENU}<div>{body}</div></body>", weights) == expected
    for name in ("sponsored", "cookie-bar", "adsbygoogle", "user-comments"):
        assert main_text(f'<div><p>One two</p><div class="{name}">no</div><p>three four</p></div>', weights) == "One two\nthree four"


def test_unclosed_tags_take_no_time():
    assert main_text("<p " + 'a="b" ' * 50_000, {}).startswith("<p a=")


def test_names_that_only_resemble_a_menu_and_wrappers_stay():
    text = "word " * 60
    body = f'<h2 id="privacy-notice">Our privacy notice in short</h2><p class="share-price">It rose by two</p><p>{text}</p>'
    expected = f"Our privacy notice in short\nIt rose by two\n{text.strip()}"
    for start, end in (('<body class="no-sidebar">', "</body>"), ('<body class="sidebar">', "</body>"), ("<form method=post>", "</form>")):
        for a, b in (("<article>", "</article>"), ("<div>", "</div>")):
            assert main_text(f'{start}<nav>{"menu " * 9}</nav>{a}{body}{b}<div class="ad">Buy it</div>{end}', {}) == expected
    assert main_text(f'<main><div class="social"><p>{text}</p></div></main>', {}) == text.strip()
    assert main_text(f'<nav>{"menu " * 50}</nav><p>This page has moved away</p>', {}) == "This page has moved away"
    assert main_text(f'<article><p>A short piece of news</p></article><div class="comments">{text}</div>', {}) == "A short piece of news"


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "plain words", "x"), (4, "plain words", None), (5, "<p>" + "w " * 200_000, "x")]
    got = extract(spark.createDataFrame(rows, "page_id long, html string, text string"), {}).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, ""), (2, ""), (3, "<p"), (4, "plain words"), (4, "plain words"), (5, ("w " * 200_000).strip())]
