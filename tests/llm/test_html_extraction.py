"""Test main-text extraction on sample pages and on layouts not seen in training."""

import html
import random
import re

import pytest
from pyspark.sql.functions import col

from mailtally.llm import queries
from mailtally.llm.html_extraction import PRIOR, extract_pages, fit_page_model
from tests.llm.corpus import collect_ordered, pages, prose

# Synthetic page templates. {story} is the article, and each {other} is unrelated prose.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article>{story}
        <footer>{other}</footer></article><section id=comments><h2>Comments</h2>
        <article><p>{other}</p></article><article><p>{other}</p></article></section></main>
        <aside><article><p>{other}</p></article></aside><footer><p>{other}</p></footer>""",
    "classes": """<div class="cookie-notice">{other}<button>OK</button></div>
        <div id="topNav">{menu}</div><div class="layout has-sidebar"><div class="post-body">{story}
        <div class="ad-slot"><p>{other}</p></div></div><div class=sidebar><p>{other}</div></div>
        <div class="comment-list"><p>{other}<p>{other}<p>{other}</div>""",
    "bare": """<div>{menu}</div><div><div class="x1">{story}</div><div class="x2">{menu}
        <div>{short}</div></div></div><div>© {short}</div>""",
    "unmarked_comments": """<div>{menu}</div><div>{story}</div><div><h3>3 replies</h3>
        <div><b>ann</b><p>{other}</p></div><div><b>bo</b><p>{other}</p></div></div>""",
    "table": """<table><tr><td>{menu}<td>{story}<td><div class=advert>{other}</div>
        <tr><td colspan=3>{short}</table>""",
    "inside_form": """<form action="/"><div class=menu>{menu}</div><div id=content>{story}
        <form><label>Mail</label><input><p>{short}</p></form></div></form>""",
    "long_thread": """<nav>{menu}</nav><div>{story}</div><div id="comments">{thread}</div>""",
    "comments_inside": """<article>{story}<div><div><span>ann, 3 May</span><p>{other}</p></div>
        <div><a href=/u>bo</a><p>{other}</p><a href=/r>Reply</a></div></div></article>""",
    "headed_comments": """<div>{story}<div><h3>Comments (9)</h3><p>{other}<p>{other}</div></div>""",
    "flat": """<body><div>This site uses cookies.</div>{menu}{story}<div>© {short}</div></body>""",
    "prose_all_around": """<div class=a><div>{other}</div>{menu}</div><div class=b><div class=c>
        <h4>About</h4><p>{other}</div><div class=d>{story}</div><div class=e><div><p>{other}</div>
        <div><p>{other}</div><div><p>{other}</div></div></div><div class=f>{other}</div>""",
    "main_only": """<body><div role=banner>{short}</div><main>{story}<div hidden>{other}</div>
        <script>let a = "<p>{short}</p>";</script><ul><li><a href=/a>{short}</a></ul></main>""",
}


def render_page(rng, layout):
    """Fill a layout with random text and return the HTML and its expected main text."""
    title = prose(rng, 6).rstrip(".")
    blocks = [prose(rng, size) for size in rng.sample([60, 45, 1, 30, 3], 5)]
    renderers = {
        "story": lambda: f"<h1>{title}</h1>"
        + "".join(f"<p>{block}</p>\n" for block in blocks),
        "menu": lambda: "<ul>" + f"<li><a href='/x'>{prose(rng, 2)}</a>" * 5 + "</ul>",
        "other": lambda: prose(rng, 25),
        "short": lambda: prose(rng, 7),
        "thread": lambda: f"<div class=comment><p class=content>{prose(rng, 40)}</div>"
        * 12,
    }
    page = re.sub(r"\{(\w+)\}", lambda match: renderers[match[1]](), layout)
    return page, " ".join(" ".join([title, *blocks]).split())


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_page_model(spark.read.parquet(f"{sample_dir}/pages.parquet"))


def extract_texts(spark, model, html_docs):
    rows = collect_ordered(
        extract_pages(pages(spark, [(None, markup) for markup in html_docs]), model)
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


def test_extracts_exact_article_text_from_sample_pages(spark, sample, sample_dir):
    articles = [
        re.search("(?s)<article>(.*)</article>", row["html"])[1]
        for row in sample("pages")
    ]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert [
        row.text for row in collect_ordered(queries.page_texts(spark, sample_dir))
    ] == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, model, layout):
    rng = random.Random(0)
    html_docs, expected = zip(*(render_page(rng, LAYOUTS[layout]) for _ in range(10)))
    assert extract_texts(spark, model, html_docs) == list(expected)


def test_trains_on_mixed_layouts_without_labels(spark):
    rng = random.Random(1)
    html_docs, expected = zip(
        *(render_page(rng, layout) for layout in [*LAYOUTS.values()] * 20)
    )
    model = fit_page_model(pages(spark, [(None, markup) for markup in html_docs]))
    assert extract_texts(spark, model, html_docs) == list(expected)


def test_extracts_full_article_across_sections_divs_and_tables(spark, model):
    rng = random.Random(3)
    blocks = [prose(rng, 30).replace("\n", " ") for _ in range(4)]
    bodies = [
        "".join(f"<section><h2>Part</h2><p>{block}</section>" for block in blocks),
        "".join(f"<div>Part {block}</div>" for block in blocks),
        "<br><br>".join(f"Part {block}" for block in blocks),
        "<table>"
        + "".join(f"<tr><td>Part<td>{block}" for block in blocks)
        + "</table>",
    ]
    menu = "<div><a href=/>Home</a> <a href=/a>About</a></div>"
    html_docs = [f"{menu}<div><h1>Title</h1>{body}</div>{menu}" for body in bodies]
    assert (
        extract_texts(spark, model, html_docs)
        == ["Title Part " + " Part ".join(blocks)] * 4
    )


def test_explicit_labels_override_prior(spark):
    rng = random.Random(2)
    bodies = [prose(rng, 40).replace("\n", " ") for _ in range(301)]
    html_docs = [
        f"<article><h1>Heading {i}</h1><p>{text}</p></article>"
        for i, text in enumerate(bodies)
    ]
    labelled_df = pages(spark, list(zip(bodies, html_docs))[1:]).withColumn(
        "truth", col("url")
    )
    assert extract_texts(spark, PRIOR, html_docs[:1]) == [f"Heading 0 {bodies[0]}"]
    assert (
        extract_texts(spark, fit_page_model(labelled_df, "truth"), html_docs[:1])
        == bodies[:1]
    )


def test_handles_malformed_and_edge_case_html(spark, model):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav><!-- open comment <p>text": "",
        "Just text, 1 < 2.": "Just text, 1 < 2.",
        "<article><p>a&amp;b &lt;i&gt; &#x1F600;&#233;\n\t c<br>d<P>e": "a&b <i> 😀é c d e",
        "<article><p title='a>b'>un<b>bro</b>ken <a href=x>link</a> here.": "unbroken link here.",
        "<article><header><h1>Title</h1><nav>Menu</nav></header>Body.</div>": "Title Body.",
        "<article><p>Text.<span class=ad>Buy <span>it</span> now</span></p><style>p{": "Text.",
        "<article><ul><li>One<li>Two</ul><pre> x  = 1 </pre></article>": "One Two x = 1",
        "<article><h2 id=discussion>Why</h2><pre>x <i class=comment># y</i></pre>": "Why x # y",
        "<p>Big &#" + "9" * 5_000 + ";": "Big \ufffd",
        "<div>" * 5_000 + "<p>Deep down.": "Deep down.",
        "<p>Open tags." + "<a " * 100_000: "Open tags.",
        "<article>" + "<p>Many lines." * 20_000: " ".join(["Many lines."] * 20_000),
    }
    assert extract_texts(spark, model, cases) == list(cases.values())
