"""Test the maximum subarray search against brute force, and main text extraction on synthetic pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm.html_extraction import (
    ExtractionModel,
    find_max_subarray,
    fit_extraction_model,
    weight,
)
from lapsewise.llm.html_tokens import tokenize_html
from tests.llm.corpus import generate_text
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, html string, text string"


def make_page(i: int, wrapper_tag: str) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected main text."""
    first_paragraph = generate_text(i, 60)
    second_paragraph = generate_text(i + 1, 40)
    boilerplate = generate_text(i + 2, 150)
    html = f"""<!DOCTYPE html><html><head><title>{boilerplate}</title><style>p>b{{}}</style></head><body class="left-sidebar">
    <header><nav><ul><li><a href="/">Home<li><a href='/a>b'>News</a></ul></nav></header><!-- <p>old</p> -->
    <div class="cookie-notice">We use cookies on this site.</div>
    <{wrapper_tag}><h1>Fish &amp; chips &#8364;{i}</h1><P>{first_paragraph} <a href=/x>see  mo</a><b>re\n<script>s="</p>"</script>
    <div id="ad-1"><p>Buy now</p></div><p>\t{second_paragraph}<br>1 < 2 &lt;b&gt;</p></{wrapper_tag}>
    <section class="comments"><p>{boilerplate}</p></section><form><label>Name</label></form>
    <aside>{boilerplate}</aside><footer>&copy; Nobody"""
    return (
        html,
        f"Fish & chips €{i}\n{first_paragraph} see more\n{second_paragraph}\n1 < 2 <b>",
    )


def extract_texts(
    spark, model: ExtractionModel, html_pages: list[str | None]
) -> list[str]:
    pages_df = make_df(
        spark,
        [(i, html, "an earlier text") for i, html in enumerate(html_pages)],
        PAGES_SCHEMA,
    )
    return [row.text for row in model.extract(pages_df).orderBy("page_id").collect()]


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    subarray_sums = [
        sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(subarray_sums)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "/",
                "p",
                "li",
                "a",
                " ",
                "=",
                '"',
                "<!--",
                "script",
                "&#",
                "<![",
            ]
        )
    )
)
def test_tokenizer_handles_malformed_html(fragments):
    assert all(token.size >= 0 for token in tokenize_html("".join(fragments)))


@pytest.mark.parametrize("labelled", [0, 20])
def test_extracts_main_text_with_and_without_article_tag(spark, labelled):
    training_rows = [(i, make_page(i, "article")[0], None) for i in range(labelled)] + [
        (None, None, None)
    ]
    model = fit_extraction_model(make_df(spark, training_rows, PAGES_SCHEMA))
    assert all(
        (weight(name, model.probabilities) > 0) == name.startswith("word")
        for name in model.probabilities
    )
    long_text = generate_text(1, 100_000)
    cases = [
        make_page(100, "article"),
        make_page(100, "article"),
        make_page(200, "div"),
        (f"<p>{long_text}", long_text),
        ("plain", "plain"),
    ]
    cases += [
        (None, ""),
        ("", ""),
        ("<nav>Only a menu</nav>", ""),
        ("<b " * 50_000, ""),
        ("&#" + "9" * 5000, "�"),
    ]
    assert extract_texts(spark, model, [html for html, _ in cases]) == [
        text for _, text in cases
    ]


def test_labelled_pages_override_priors(spark):
    def make_html(wrapper_tag: str) -> str:
        return f"<center>{generate_text(1, 200)}</center><{wrapper_tag}><p>{generate_text(2, 30)}</p></{wrapper_tag}>"

    model = fit_extraction_model(
        make_df(
            spark, [(i, make_html("story"), None) for i in range(100)], PAGES_SCHEMA
        ),
        ["story"],
    )
    assert (
        extract_texts(spark, model, [make_html("div")])
        == [generate_text(2, 30)]
        != extract_texts(spark, ExtractionModel(), [make_html("div")])
    )


def test_detects_boilerplate_attribute_variants_without_false_positives(spark):
    first = generate_text(1, 40)
    middle = generate_text(2, 20)
    last = generate_text(3, 40)
    boilerplate_attrs = [
        "class=commentList",
        "ID='AD_2'",
        'id="ad2"',
        "hidden",
        'style="color: red; DISPLAY: none"',
    ]
    content_attrs = [
        'title="the hidden class=ad"',
        'class="hasSidebar"',
        'id="3ad9f"',
        'id="ad9f3"',
        'class="-" shadow',
    ]
    html_pages = [
        f"<article><p>{first}<p {attrs}>{middle}<p>{last}</article>"
        for attrs in boilerplate_attrs + content_attrs
    ]
    expected = [f"{first}\n{last}"] * len(boilerplate_attrs) + [
        f"{first}\n{middle}\n{last}"
    ] * len(content_attrs)
    assert extract_texts(spark, ExtractionModel(), html_pages) == expected


def test_extracts_article_from_page_wrapped_in_form(spark):
    article_text = generate_text(1, 40)
    comment_text = generate_text(2, 90)
    html = f"<form>Search<article><p>{article_text}</article><div id=comments><article><p>{comment_text}</article></div></form>"
    assert extract_texts(spark, ExtractionModel(), [html]) == [article_text]
