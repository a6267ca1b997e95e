"""Extraction from small pages made up for the tests, with each kind of part that doesn't belong to the article."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from consentlake.llm import html_text

BESIDE = """<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<aside>Side</aside><form action="/s"><input><button>Go</button></form><div id='comments'><p>Reader says</p></div>"""


def page(article, before=BESIDE, after="<footer>&copy; Site</footer>"):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{before}{article}{after}</body></html>"


def texts(spark, rows):
    frame = spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, host string")
    found = html_text.extract(frame).collect()
    assert len(found) == len(rows)
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_article_element(spark):
    article = """<article><h1>A &amp; B</h1><p>One <b>bold
      word<br>next</p><!-- gone <p>no</p> --><div class="ad"><p>Buy</p></div><script>if (a<b) "</script><p>Two&nbsp;&#233;
      <ul><li>x<li>y</ul><section class="comments">Nice!</section><p>End &lt;p&gt; 3 < 4</article>"""
    found = texts(spark, [(i, f"https://a.test/{i}", page(article.replace("One", f"One{i}"))) for i in range(3)])
    assert found[1] == "A & B\n\nOne1 bold word next\n\nTwo é\n\nx\n\ny\n\nEnd <p> 3 < 4"


def test_template_finds_the_slot_without_an_article_element(spark):
    body = lambda i: f"<div class='box'><p>Tiny</p></div><div class='story'><p>{'Long text of page ' * 5}{i}</p><p>More {i}</p></div>"
    rows = [(i, f"http://b.test/{i}", page(body(i))) for i in range(6)]
    found = texts(spark, [*rows, (9, "http://b.test/9", page("<div class='other'><p>Another layout</p></div>"))])
    assert found[3].endswith("3\n\nMore 3")
    assert found[9] == "Another layout"


def test_odd_pages(spark):
    cut = page("<article><p>Cut off he", after="")[: -len("</body></html>")]
    found = texts(spark, [(1, None, None), (2, "", ""), (3, "no url", "plain text"), (4, "http://c.test", cut + " &am"), (5, "http://c.test", cut + "<p"), (6, "http://c.test", "<script>never closed <p>x"), (7, "http://c.test", page("<article></article>")), (7, "http://c.test", page("<article>Same id</article>"))][:7])
    assert found == {1: "", 2: "", 3: "plain text", 4: "Cut off he &am", 5: "Cut off he", 6: "", 7: ""}
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_code_is_not_read_as_tags():
    code = "<script>for(i=0;i<n;i++)f(i)</script>"
    assert html_text.main_text(f"<article><p>One</p>{code}<p>Two</p><svg><style>a<b</style><!-- </svg> --><text>No</text></svg><p>Three</p></article>{code}", None) == "One\n\nTwo\n\nThree"


def test_names_of_containers_around_the_article():
    story = "<p>The story of the day, told at length</p>"
    for tag, names in (("body", "class='has-sidebar'"), ("div", "class='header-fixed'"), ("div", "id='search-page'"), ("form", "id='main-form'")):
        for inner in (f"<article>{story}</article>", f"<div>{story}</div>"):
            whole = f"<html><{tag} {names}><nav>Menu</nav>{inner}<div class='related'><p>More</p></div></{tag}></html>"
            assert html_text.main_text(whole, None) == "The story of the day, told at length"
    comments = f"<div id='comments'><article class='comment-body'><p>{'Well said. ' * 50}</p></article></div>"
    assert html_text.main_text(f"<body class='comments-open'><article>{story}</article>{comments}</body>", None) == "The story of the day, told at length"


def test_small_blocks_that_all_pages_share_do_not_replace_the_article(spark):
    byline, tip = "<div class='byline'>By the staff</div>", "<div class='tip-{0}'>Tip {0}</div>"
    body = {
        "ids": lambda i: f"{byline}<article id='post-{i}'><p>Story {i}</p></article>",
        "missing": lambda i: byline + (f"<article><p>Story {i}</p></article>" if i else "<div class='gallery'><p>Story 0</p></div>"),
        "divs": lambda i: f"{byline}<div class='text' id='story-{'abcd'[i]}'><p>Story {i}</p></div>",
        "lead": lambda i: f"{byline}<div class='lead'>Lead {i}{tip.format(i) if i == 2 else ''}</div><article><p>Story {i}</p></article>",
    }
    rows = [(10 * n + i, f"https://{name}.test/{i}", page(make(i))) for n, (name, make) in enumerate(body.items()) for i in range(4)]
    found = texts(spark, rows)
    assert [found[i] for i in range(4)] == [found[10 + i] for i in range(4)] == [found[20 + i] for i in range(4)] == [f"Story {i}" for i in range(4)]
    assert [found[30 + i] for i in range(4)] == ["Lead 0\n\nStory 0", "Lead 1\n\nStory 1", "Lead 2\n\nTip 2\n\nStory 2", "Lead 3\n\nStory 3"]


def test_text_after_the_last_tag_is_whole():
    for rest in ("", "<", "</", "<a href='/x", '<a href="/x y'):
        assert html_text.main_text(f"<p>if a < b then c {rest}", None) == "if a < b then c"
    assert html_text.main_text("1 < 2 & 3 < 4", None) == "1 < 2 & 3 < 4"


def test_parts_of_the_article_are_kept():
    read = lambda inner: html_text.main_text(f"<body><nav>Menu</nav><article>{inner}<p>{'The end of a story. ' * 9}</p></article></body>").split("\n\n")[:-1]
    assert read("<p>Let <math><mi>x</mi>+<mi>y</mi></math> be even</p>") == ["Let x+y be even"]
    assert read("<div class='search'><p>How we search</p></div><div class='search'>Go</div>") == ["How we search", "Go"]
    assert read("<div class='search'><input>Go</div>") == []
    assert read("<header><h1>Headline</h1><p>By the staff</p></header>") == ["Headline"]
    assert read("<div class='article-header'><h2>Headline</h2><span>Monday</span></div>") == ["Headline"]


def test_lists_of_links_are_no_main_text():
    latest = "<div class='latest'><ul><li><a href='/1'>One story</a><li><a href='/2'>Another story</a></ul></div>"
    assert html_text.main_text(f"<body>{latest}<div><p>See <a href='/3'>this</a> for more on it</p></div></body>") == "See this for more on it"
    assert html_text.main_text(f"<body>{latest}</body>") == "One story\n\nAnother story"


def test_classes_of_equal_occurrence_vectors(spark):
    """Against vectors written out in full, over made-up hosts with boxes that hold the same, some or other texts."""
    rng, rows, want = random.Random(4), [], {}
    for site in range(12):
        made = []
        for _ in range(rng.randrange(1, 9)):
            boxes = [(box, [rng.choice([f"{box} says", f"{box} says", f"{box} asks", f"word {rng.random()}"]) for _ in range(rng.randrange(1, 3))]) for box in "uvwxyz" if rng.random() < 0.7]
            made.append([("top", ["Top"]), *boxes])
        vectors, inside = defaultdict(dict), {}
        different = {str(m): m for m in made}
        for page, parts in different.items():
            count = Counter(key for box, texts in parts for key in [("box", box), *((box, word) for t in texts for word in t.split())]) + Counter({("box", ""): 1})
            for key, n in count.items():
                vectors[key][page] = n
                inside[key] = [("box", key[0]), ("box", "")]
        for parts in made:
            number = len(rows)
            rows.append((number, f"http://s{site}.test/{number}", "<body>" + "".join(f"<div class='{box}'>" + "".join(f"<p>{t}</p>" for t in texts) + "</div>" for box, texts in parts) + "</body>"))
            fixed = lambda box, t: all(len(vectors[box, word]) >= 3 and any(vectors[box, word] == vectors[c] for c in inside[box, word]) for word in t.split())
            every = [(box, t) for box, texts in parts for t in texts]
            want[number] = "\n\n".join([t for box, t in every if not fixed(box, t)] or [t for _, t in every])
    found = texts(spark, rows)
    assert found == want
    assert sum("Top" not in t for t in want.values()) > 20


def test_words_are_tokens(spark):
    """The words of a label belong to the template, even where it stands in blocks that differ; a block with a word of its own is kept."""
    label = ["<p>Printed in</p><p>London</p>", "<p>Printed</p><p>in London</p>", "<p>Printed in London</p>"]
    body = lambda i: f"<div class='imprint'>{label[i % 3]}</div><div class='story'><p>Story number {i}</p></div>"
    assert texts(spark, [(i, f"http://d.test/{i}", page(body(i))) for i in range(6)]) == {i: f"Story number {i}" for i in range(6)}


def test_tokens_are_taken_from_the_whole_page():
    read = html_text.tokens(["h"] * 3, [1, 2, 3], [page(f"<article><p>By word{i}</p></article>") for i in range(3)]).to_pylist()
    inside = html_text._containers("html/body/article")
    assert [len(row["pages"]) for row in read if row["around"] == list(inside)] == [3]
    assert inside[-1] in [row["token"] for row in read if row["around"] is None]
