"""Test HTML parsing and main text extraction on synthetic sites, with and without markup hints."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import generate_sentence
from tests.support import rows_of
from tradeassay.llm.markup import Page
from tradeassay.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    prune_page,
    build_site_style_trees,
)

FRAGMENTS = [
    *"<>/=\"' &;ax\n",
    "<p",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<b>",
    "</a>",
    "<!--",
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_standalone_text(source: str | None) -> str:
    return prune_page(Page(source), {}, PruningConfig())


@pytest.mark.parametrize(
    "source, text",
    [
        (None, ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<P>a&nbsp;&amp;\n\tb &#x1F6A2;&lt;p&gt;<p> </p><p>c<i>d</i> e",
            "a & b 🚢<p>\ncd e",
        ),
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style><!-- <p>x -->y",
            "y",
        ),
        (
            '<p title="a > b">one<br>two<p><b>three<p>four</b></div></p><a href="cut',
            "one\ntwo\nthree\nfour",
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><th>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header>h</header><nav>n</nav><p>body</p><aside>s</aside><footer>f</footer>",
            "body",
        ),
        (
            "<p>body<p class=ad>buy<div id=comments><article>me too</article></div>",
            "body",
        ),
        (
            "<p>a <span class='ad'>buy <span>now</span></span>b<button>x</button><p hidden>c",
            "a b",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        (
            "<div>hi</div><article><header><h1>T</h1></header>text<form>mail</form></article>",
            "T\ntext",
        ),
        (
            "<form><div class=with-sidebar><h1>T</h1>long text<div class=sidebar>s</div>",
            "T\nlong text",
        ),
        (
            "<div><a href=/>Home</a> <a href=/b>Blog</a></div>"
            "<div>See <a href=x>this</a> too</div>",
            "See this too",
        ),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("<p>word</p>" * 50_000, "\n".join(["word"] * 50_000), id="long"),
    ],
)
def test_extracts_standalone_page_text_using_markup(source, text):
    assert extract_standalone_text(source) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = extract_standalone_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_node_importance_uses_style_and_text_entropy(spark):
    bodies = [
        "<div>aa</div>",
        "<div>aa<ul></ul></div>",
        "<div>bb</div>",
        "<div>cc<ul></ul></div>",
    ]
    rows = [
        (n, f"http://user@Site.example:80/{n}", f"same{body}")
        for n, body in enumerate(bodies * 2)
    ]
    tree_df = build_site_style_trees(make_pages_df(spark, rows))
    even_split_entropy = math.log(2, 4)
    assert rows_of(tree_df, "host", "n_pages", "presentation", "content") == [
        ("site.example", 4, 0, 0),
        ("site.example", 4, even_split_entropy, 1 - even_split_entropy / 2),
    ]


@pytest.mark.parametrize("use_markup", [False, True])
def test_learns_site_template_without_semantic_markup(spark, any_limits, use_markup):
    rng, rows, expected = random.Random(11), [], []
    notice, quote, *adverts = (
        generate_sentence(rng, n_words) for n_words in (90, 8, 7, 7)
    )
    for page_id in range(30):
        blocks = [generate_sentence(rng, rng.randint(5, 20)) for _ in range(3)] + [
            quote
        ] * (page_id % 2)
        html = (
            f"<div>Welcome</div><div><div class=k{page_id}>{rng.choice(adverts)}</div>"
            f"<div><h2>{blocks[0]}</h2><p>{'<p>'.join(blocks[1:])}</div></div><p>{notice}"
        )
        rows.append((page_id, f"https://site.example/{page_id}", html))
        expected.append((page_id, "\n".join(blocks)))
    rows += [(30, "https://site.example/", f"<div>Welcome</div><p>{notice}")]
    rows += [(31, "https://other.example/", f"<p>{notice}")]
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), PruningConfig(use_markup=use_markup)
    )
    assert rows_of(extracted_df, "page_id", "text") == [
        *expected,
        (30, ""),
        (31, notice),
    ]


def test_learns_rare_template_on_large_site(spark, any_limits):
    # The site and its boilerplate notice are synthetic test data.
    rng = random.Random(28)
    notice = generate_sentence(rng, 40)
    texts = [generate_sentence(rng, 15) for _ in range(700)]
    sources = [
        f"<div class=x>{text}</div><div class=y>{notice}</div>" for text in texts[:3]
    ]
    sources += [f"<div>{text}</div>" for text in texts[3:]]
    rows = [
        (n, f"https://site.example/{n}", source) for n, source in enumerate(sources)
    ]
    rows += [(700, "https://site.example/copy", sources[0])] * 30
    rows += [(701, "https://other.example/", sources[0])]
    assert rows_of(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == [
        *enumerate(texts),
        *[(700, texts[0])] * 30,
        (701, f"{texts[0]}\n{notice}"),
    ]


def test_preserves_duplicate_page_text_and_handles_edge_cases(spark):
    rows = [
        (n, "http://a.example/", f"<nav>{n}</nav><article>Same é</article>")
        for n in range(5)
    ]
    rows += [(5, None, "<div>Copied</div>")] * 4 + [(6, "", None), (None, "no url", "")]
    extracted_df = extract_main_text(
        corpus.with_conflicting_columns(make_pages_df(spark, rows))
    )
    assert rows_of(extracted_df, "page_id", "text", "n_chars") == [
        (None, "", 0),
        *((n, "Same é", 6) for n in range(5)),
        *[(5, "Copied", 6)] * 4,
        (6, "", 0),
    ]
    corpus.assert_conflicting_columns_preserved(extracted_df)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
