"""Tests for HTML main-text extraction. The pages defined here are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankfactor.llm import queries
from rankfactor.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    build_weak_labels,
)
from rankfactor.llm.tables import read_table
from rankfactor.sources.tables import small_table
from tests.llm.corpus import random_text, rows_by, stored, with_conflicting_columns

ONE, TWO, REMARK = (random_text(random.Random(seed), 40) for seed in range(3))
LINK_LIST_HTML = "<ul>" + '<li><a href="/x">Some page</a></li>' * 8 + "</ul>"

EXTRACTION_CASES = {
    None: "",
    "": "",
    f"a&#{'9' * 5000};b": "a\ufffdb",
    "<nav>Home</nav><footer>Imprint</footer>": "",
    "just  text &lt;b&gt; 1 < 2": "just text <b> 1 < 2",
    "<title>T</title><script>a='</p><p>x'</script><!-- <p>no --><P title='a>b'>Yes</P>": "Yes",
    "<article><header><h1>Hi</h1></header><p>a<b>b</b>\n c&amp;&#233;<br>d<p>e": (
        "Hi\nab c&é\nd\ne"
    ),
    f"<div>{REMARK}</div><article><p>Short.</p></article><div>{REMARK}</div>": "Short.",
    f'<article><p>A</p><aside>{LINK_LIST_HTML * 5}</aside><div class="ad-slot">{REMARK}</div><p>B</p>'
    f'<section id="comments"><article><p>{REMARK}</p></article></section></article>': "A\nB",
    f"<div>{LINK_LIST_HTML}</div><div><p>{ONE} <a href=x>link</a></p><p>{TWO}</p></div><div>{LINK_LIST_HTML}</div>"
    "<div>Small print</div>": f"{ONE} link\n{TWO}",
    f'<div class="page has-sidebar"><form><main><h2>Hi</h2><p>{ONE}</p><form>Join us</form></main>'
    f'</form><div class="sidebar">{REMARK}</div></div>': f"Hi\n{ONE}",
    f"<article><p>{ONE}<ul><li>x<li>y</ul><table><tr><td>1<td>2</table>": f"{ONE}\nx\ny\n1\n2",
    f'<p>{ONE}</p><p style="display: none">{REMARK}</p><a href="cut off': ONE,
    f'<div class="content-sidebar-wrap"><nav>Home</nav><article>{ONE}</article></div>': ONE,
    f"<div><p>{ONE}</p></div><aside><article>{REMARK} {REMARK}</article></aside>": ONE,
    f'<div class="post-date">Today</div>{LINK_LIST_HTML}<div>{ONE}<br>{TWO}</div>': f"{ONE}\n{TWO}",
    f'<main><h1>Hi</h1><div class="entry-content"><p>{ONE}</p></div><p>Top</p></main>': (
        f"Hi\n{ONE}"
    ),
    f'<form><input name="__VIEWSTATE"><nav>Home</nav><p>{ONE}</p></form><form>{REMARK}</form>': ONE,
    f"<div><p>{ONE}</p><div><h3>12 Comments</h3><p>{REMARK}</p></div></div>": ONE,
    f"<article><p>{ONE}</p><h2>Leave a reply</h2><p>{REMARK}</p></article>": ONE,
    f"<article><p>{ONE}</p><h2>Comments</h2><p>{TWO}</p></article>": f"{ONE}\nComments\n{TWO}",
    "<article>"
    + f"<div><p>{ONE}" * 20_000
    + "</b>" * 20_000: "\n".join([ONE] * 20_000),
}


def extract_texts(spark, htmls, weights):
    pages = small_table(spark, list(enumerate(htmls)), "page_id BIGINT, html STRING")
    extracted = extract_main_text(
        with_conflicting_columns(pages, "text"), weights
    ).orderBy("page_id")
    return extracted.toArrow()["text"].to_pylist()


@given(st.lists(st.integers(-4, 4), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(sum(scores[a:b]) for a in range(16) for b in range(16))
    assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum


def test_query_extracts_full_article_text(spark, sample_dir):
    actual = rows_by(queries.html_extraction(spark, sample_dir), "page_id")
    pages = stored(sample_dir, "pages", "page_id", "html")
    assert actual.keys() == pages.keys()
    for page_id, page in pages.items():
        article = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        assert (actual[page_id]["text"], actual[page_id]["n_chars"]) == (
            text,
            len(text),
        )


@pytest.mark.parametrize("trained", [False, True])
def test_handles_varied_layouts_and_malformed_html(spark, sample_dir, trained):
    pages = read_table(spark, sample_dir, "pages")
    weights = fit_token_weights(build_weak_labels(pages)) if trained else TokenWeights()
    assert (
        extract_texts(spark, [*EXTRACTION_CASES, *EXTRACTION_CASES], weights)
        == [*EXTRACTION_CASES.values()] * 2
    )


@pytest.mark.parametrize("trained", [False, True])
def test_prefers_main_content_over_teaser_article(spark, trained):
    main_content = f"<main><h1>Hi</h1><p>{ONE}</p><p>{TWO}</p></main>"
    teaser = "<div><article><p>Read this next</p></article></div>"
    htmls = [main_content + teaser, teaser + main_content]
    pages = small_table(
        spark, list(enumerate(htmls * 50)), "page_id BIGINT, html STRING"
    )
    weights = fit_token_weights(build_weak_labels(pages)) if trained else TokenWeights()
    assert extract_texts(spark, htmls, weights) == [f"Hi\n{ONE}\n{TWO}"] * 2


def test_learns_layout_from_labelled_pages(spark):
    rng = random.Random(17)

    def make_page():
        lines = [random_text(rng, 2) for _ in range(10)]
        content_html = "".join(f"<dd><i>{line}</i></dd>" for line in lines)
        return f"{content_html}<center>{random_text(rng, 3)}</center>", "\n".join(lines)

    labelled = small_table(
        spark, [make_page() for _ in range(100)], "html STRING, text STRING"
    )
    htmls, texts = map(list, zip(*(make_page() for _ in range(5))))
    assert extract_texts(spark, htmls, fit_token_weights(labelled)) == texts
    assert extract_texts(spark, htmls, TokenWeights()) != texts
