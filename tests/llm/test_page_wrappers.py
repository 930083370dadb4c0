"""Articles of pages that share a template, and of pages that don't."""

from __future__ import annotations

import random

from refinery.llm.page_wrappers import align, article_text, extract_articles, fold, infer_wrappers

SCHEMA = "page_id long, url string, html string, place string, h int, text string"


def page(rng, number):
    """A page of an invented template, and the text of its article."""
    word = lambda: "".join(rng.choice("abcdefgh&") for _ in range(rng.randint(2, 8)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(3, 25)))
    head, parts = sentence(), [sentence() for _ in range(rng.randint(1, 9))]
    shown = lambda t: t.replace("&", "&amp;")
    body = "".join(f"<p>{shown(p).replace(' ', chr(10) + '  ', 1)}</p>\n" for p in parts)
    notice = f'<div class="cookie-notice">{word()} accept</div>' if number % 2 else ""
    comments = "".join(f'<div class="comment"><p>{sentence()}</p></div>' for _ in range(rng.randint(0, 5)))
    html = (
        f"<html><head><title>{shown(head)}</title><style>p {{}}</style></head><body>{notice}"
        f'<nav><a href="/">Home</a></nav><header>Site</header><!-- <p>hidden</p> --><script>var x = "<p>no</p>";</script>'
        f'<div id="main"><h1>{shown(head)}</h1>{body}<form><input name="q"><p>Write to us</p></form></div>'
        f'<div class="sidebar"><p>{sentence()}</p></div><div id="comments">{comments}</div><footer>&copy; us</footer></body></html>'
    )
    return html, " ".join([head, *parts])


def test_articles(spark):
    rng = random.Random(2)
    made = [page(rng, i) for i in range(30)]
    rows = [(i, f"https://www.Site.example/{i}", html, "x", 1, "y") for i, (html, _) in enumerate(made)]
    odd = {
        100: (None, ""),
        101: ("", ""),
        102: ("just text", "just text"),
        103: ("<p>a<b>b</b>&nbsp;c<p>d<br>e", "ab c d e"),
        104: ("<script>only()</script>", ""),
        105: ("</div></p><td>odd &#x41;&lt;", "odd A<"),
    }
    rows += [(i, None if i % 2 else "no url", html, None, None, None) for i, (html, _) in odd.items()]
    rows += [rows[0], (None, rows[1][1], rows[1][2], None, None, None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = extract_articles(pages).collect()
    assert len(found) == len(rows)
    want = {i: text for i, (_, text) in enumerate(made)} | {i: text for i, (_, text) in odd.items()} | {None: made[1][1]}
    for r in found:
        assert r.text == want[r.page_id], r.page_id
        assert r.n_chars == len(r.text)
    assert extract_articles(pages.limit(0)).collect() == []


def test_wrapper_has_slots_repetitions_and_optional_parts(spark):
    rows = [("a.example", f"<main><h1>t{i}</h1>{'<p>x%d</p>' % i * (i + 1)}{'<hr>' * (i % 2)}</main>") for i in range(4)]
    found = infer_wrappers(spark.createDataFrame(rows, "host string, html string")).first()
    assert found.wrapper == "<main> <h1> # <p+> #+ <hr?>"
    assert found.place == "/main"


def test_align_and_fold():
    stream = [[sign, "", number, 1, 0, 1] for number, sign in enumerate(["li", "#", "li", "#", "li", "#", "hr"])]
    folded = fold(stream)
    assert [t[0] for t in folded] == ["li+", "#+", "hr"]
    assert [t[0] for t in align(folded, [["li", "", 1, 1, 0, 1], ["#", "", 1, 1, 0, 1]])] == ["li+", "#+", "hr?"]


def test_layout_names_and_page_wide_forms_keep_the_article():
    story = "<h1>A title</h1><p>The story.</p>"
    for html in (
        f'<body class="single no-sidebar">{story}</body>',
        f'<body class="sidebar"><article class="post comments-open">{story}</article></body>',
        f'<div class="has-banner">{story}</div><div class="site-footer">us</div><ol class="comment-list"><li>Hi</ol>',
        f'<body><form id="page">{story}<div class="menu">Home</div></form><form>Your name</form></body>',
    ):
        assert article_text(html, None) == "A title The story.", html


def test_article_in_several_elements_stays_whole(spark):
    def made(i):
        parts = f"Title {i}", f"Lead {i}.", f"Long text {i}. " * 20 + "End.", f"More {i}."
        html = (
            '<body><div class="logo">The Daily<p>News<p>Sport</div><article><h1>{}</h1><p>{}</p><div class="text">{}</div>'
            '<section id="more">{}</section></article></body>'
        )
        return i, f"https://daily.example/{i}", html.format(*parts), " ".join(parts)

    rows = [made(i) for i in range(5)]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == {r[0]: r[3] for r in rows}


def test_every_layout_of_a_host_is_read_whole(spark):
    """Many pages of one layout, two of another with a teaser at the first one's place, and copies of one page."""
    story, report, copy = ("".join(f"{word} {{0}}. " for _ in range(9)) + "End." for word in ("Story", "Report", "Same"))
    rows = [(i, f"<article><h1>Title {i}</h1><p>{story.format(i)}</p></article>", f"Title {i} {story.format(i)}") for i in range(60)]
    for i in (60, 61):
        html = f'<article>Teaser {i}</article><div class="post"><p>{report.format(i)}</p></div>'
        rows.append((i, html, report.format(i)))
    rows += [(i, f"<section><p>{copy.format(0)}</p></section>", copy.format(0)) for i in range(62, 80)]
    made = [(i, "https://daily.example/", f'<body><div class="logo">The Daily</div>{html}</body>') for i, html, _ in rows]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").repartition(5)
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == {i: text for i, _, text in rows}


def test_article_behind_a_long_table(spark):
    table = "<table>" + "".join(f"<tr><th>Row {n}<td>1<td>2<td>3" for n in range(150)) + "</table>"
    texts = [f"Analysis {i}. " * 400 + "End." for i in range(15)]
    rows = [(i, "https://tables.example/", f"<body>{table}<article><p>{text}</p></article></body>") for i, text in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == dict(enumerate(texts))


def site(body, n=8):
    """Pages of one site made by ``body(i)``."""
    return [(i, "https://tales.example/", f"<html><body>{body(i)}</body></html>") for i in range(n)]


def articles(spark, rows):
    return {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_bars_beside_the_article_are_left_out(spark):
    def body(i):
        return (
            '<div class="topbar"><a href="/">Home</a> <a href="/news">News</a></div>'
            f'<div class="content"><h1>Tale {i}</h1><p>{f"Story {i} went on. " * 5}</p></div>'
            f'<div class="right-column"><p>Read next: tale {i + 1}</p></div>'
        )

    assert articles(spark, site(body)) == {i: f"Tale {i} " + " ".join([f"Story {i} went on."] * 5) for i in range(8)}


def test_headlines_in_headers_and_beside_the_text(spark):
    story = lambda i: f"<p>Story {i} is long. <a href='/x'>More</a> of it follows here, with <i>number {i}</i>.</p>"
    want = {i: f"Tale {i} By {i} Story {i} is long. More of it follows here, with number {i}." for i in range(8)}
    own_header = lambda i: f"<header>Site</header><article><header><h1>Tale {i}</h1>By {i}</header>{story(i)}</article>"
    apart = lambda i: (
        f'<div class="logo">Site</div><div class="top"><h1>Tale {i}</h1></div><div class="by">By {i}</div><div class="text">{story(i)}</div>'
        f'<div class="next"><a href="/{i}">A long title of another story, number {i}, that many should read</a></div>'
    )
    assert articles(spark, site(own_header)) == want
    assert articles(spark, site(apart)) == want


def test_deep_nesting_needs_little_memory():
    import tracemalloc

    html = '<div class="x">' * 100_000 + "<p>Deep down</p>" + "</div></b>" * 100_000
    tracemalloc.start()
    assert article_text(html) == "Deep down"
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
