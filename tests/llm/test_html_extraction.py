"""Tests for HTML main-text extraction. All sites, articles and reader comments are synthetic."""

import html
import re
from itertools import product

import pytest

from stageflow.llm.html_extraction import extract_main_text, extract_page_text
from stageflow.llm.html_outline import Outline
from stageflow.llm.html_templates import infer_templates
from stageflow.llm.jobs import page_main_text
from tests.llm.corpus import prose, create_df_with_colliding_columns
from tests.support.tables import in_order, collect_sorted_rows

# Page layouts, ranging from semantic HTML to markup with no semantic hints.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>"
    "{body}<div class=share>{teaser}</div></article><section id=comments>{comments}</section></main>"
    "<aside>{teaser}</aside><form><label>Mail</label></form><footer>{notice}</footer>",
    "named": "<div class='page has-sidebar'><div id=mainNav>{menu}</div><div class=cookie-bar>{notice}</div>"
    "<div class=story><div class=story-header><h1>{title}</h1></div><div class=story-text>{body}</div></div>"
    "<div class=sidebar>{teaser}</div></div>",
    "opaque": "<div class=qa>{menu}</div><div class=qb><p>{notice}</p><p>{teaser}</p></div><div class=qc>"
    "<h2>{title}</h2>{body}<div class=qd>{notice}</div>{menu}</div><div class=qe>{comments}</div>",
    "bare": "<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{body}</div><div>{comments}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td><p>{notice}</table>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return ``(html, article_text)``. The fixed notice is often longer than the article; comments sometimes are."""
    title = prose(seed, 5)
    paragraphs = [prose(100 * seed + i, 40) for i in range(1 + seed % 4)]
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href=/>{word}</a>" for word in prose(seed + 7, 5).split())
        + "</ul>",
        notice=prose(7777, 90),
        teaser=prose(seed + 50, 12),
        comments="".join(
            f"<div><h4>Reader {i}</h4><p>{prose(seed * i + 9, 50)}</p></div>"
            for i in range(seed % 5)
        ),
    )
    return (
        f"<html><head><title>{title} - Site</title></head><body>{markup}</html>",
        " ".join([title, *paragraphs]),
    )


def create_pages_df(spark, rows):
    return create_df_with_colliding_columns(
        spark, "page_id long, url string, html string", rows
    )


def test_extracts_articles_from_sample_pages(spark, corpus, corpus_dir):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = corpus.sql("SELECT page_id, url, html FROM pages").fetchall()
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert collect_sorted_rows(page_main_text(spark, corpus_dir)) == in_order(expected)


def test_extracts_article_from_every_layout(spark):
    cases = [
        (f"http://{name}.test/{seed}", *make_page(name, seed))
        for name, seed in product(LAYOUTS, range(1, 21))
    ]
    texts = extract_main_text(
        create_pages_df(
            spark, [(i, url, markup) for i, (url, markup, _) in enumerate(cases)]
        )
    )
    assert collect_sorted_rows(texts) == [
        (i, url, article) for i, (url, _, article) in enumerate(cases)
    ]


def test_minority_layout_on_host_gets_its_own_template(spark):
    cases = [make_page("semantic", seed) for seed in range(30, 280)] + [
        make_page("opaque", seed) for seed in range(1, 25)
    ]
    wrappers = {
        "http://mixed.test/": "<body>",
        "http://wrapped.test/": "<body><div id=app>",
    }
    cases = [
        (url, markup.replace("<body>", body), text)
        for url, body in wrappers.items()
        for markup, text in cases
    ]
    texts = extract_main_text(
        create_pages_df(
            spark, [(i, url, markup) for i, (url, markup, _) in enumerate(cases)]
        )
    )
    assert collect_sorted_rows(texts) == [
        (i, url, article) for i, (url, _, article) in enumerate(cases)
    ]


def test_template_has_nested_classes_and_applies_to_unseen_pages(spark):
    pages = [
        (seed, "http://opaque.test/", make_page("opaque", seed)[0])
        for seed in range(1, 25)
    ]
    templates = infer_templates(create_pages_df(spark, pages[:-1]))
    tokens = templates.collect()
    (root_class_id,) = {row.class_id for row in tokens if row.parent_class is None}
    comment_tokens = [row for row in tokens if row.is_record]
    assert len(comment_tokens) == 3 and {
        row.parent_class for row in comment_tokens
    } == {root_class_id}
    assert sum(row.is_text for row in tokens) == 2

    markup, article = make_page("opaque", 24)
    assert extract_page_text(Outline(markup, "opaque.test"), {}) != article
    assert (
        extract_main_text(create_pages_df(spark, pages[-1:]), templates).first().text
        == article
    )


def test_duplicate_pages_and_shared_lines_are_not_treated_as_boilerplate(spark):
    markup, article = make_page("semantic", 3)
    shared_line_pages = [
        f"<div><p>Said by all.</p><p>{prose(seed)}</p></div>" for seed in range(5)
    ]
    rows = [(1, "http://copies.test/", markup)] * 5 + [
        (2, "http://lines.test/", page) for page in shared_line_pages
    ]
    expected = [(1, article)] * 5 + [
        (2, f"Said by all. {prose(seed)}") for seed in range(5)
    ]
    assert collect_sorted_rows(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    ) == in_order(expected)


def test_heavily_duplicated_article_keeps_its_unique_block_types(spark):
    cases = [make_page("opaque", seed) for seed in range(1, 21)]
    markup, article = make_page("opaque", 23)
    last_paragraph = prose(2303, 40)
    quote = prose(77, 9)
    cases += [
        (
            markup.replace(
                f"{last_paragraph}</p>",
                f"{last_paragraph}</p><blockquote>{quote}</blockquote>",
            ),
            f"{article} {quote}",
        )
    ] * 10
    pages = create_pages_df(
        spark,
        [(i, "http://copied.test/", markup) for i, (markup, _) in enumerate(cases)],
    )
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == list(
        enumerate(article for _, article in cases)
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x41;\n\t c &unknown; 1 < 2",
            "a &lt; b A c &unknown; 1 < 2",
        ),
        ("<P>un<b>bro</B>ken<br>line<p>next</i></p>tail", "unbroken line next tail"),
        ("<script>x='</p>'</script><!-- <p>no --><p title='a>b'>yes<style>p{}", "yes"),
        (
            "<p>shown <span hidden>not</span><button>Go</button> too and <a href=x>linked</a>",
            "shown too and linked",
        ),
        ("<nav>only a menu</nav><p>cut <a href='x", "cut"),
        (
            "<form><article class=has-comments><p><a href=x>a link</a><p>more</article></form>",
            "a link more",
        ),
        (
            "<div><h1>Title</h1><div class=text><p>the long middle</div><blockquote>end",
            "Title the long middle end",
        ),
        (
            "<article><h2 id=related-work>Related work</h2><p>text<h2 class=share>Share</h2>",
            "Related work text",
        ),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=[
        "references",
        "inline",
        "code",
        "hidden",
        "truncated",
        "wrapped",
        "around",
        "anchor",
        "overlong",
        "deep",
    ],
)
def test_parses_markup_leniently(markup, text):
    assert extract_page_text(Outline(markup, ""), {}) == text


def test_extracts_text_for_every_edge_case_row(spark, unhelpful_session):
    long_text = prose(1, 60_000)
    rows = [
        (1, "http://a.test/", None),
        (1, "http://a.test/", ""),
        (None, "http://a.test/", f"<p>{long_text}"),
    ]
    rows += [(2, None, "<p>same")] * 3 + [(3, "no scheme", "plain")]
    expected = [(1, ""), (1, ""), *[(2, "same")] * 3, (3, "plain"), (None, long_text)]
    assert (
        collect_sorted_rows(
            extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
