"""Tests for main text extraction on unseen layouts, and for label decoding against brute force."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peershelf.llm.boosting import BoostedTrees
from peershelf.llm.dom import DomForest
from peershelf.llm.html_extraction import (
    decode,
    extract_main_text,
    classify_nodes,
    extract_page_texts,
    standard_extractor,
    load_or_fit_extractor,
)
from peershelf.llm.page_layouts import generate_labelled_pages
from peershelf.llm.queries import page_texts
from tests.compare import values

# All pages and their content are synthetic test data.
FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Boats were brought in from the coast."
SECOND_PARAGRAPH = "Officials expect the water to fall by Friday, although more rain is forecast for the hills. Nobody was hurt."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived here for forty years, and I have never seen anything like it. Something must be done.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Daily Post</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><h2>Replies</h2>{COMMENT_HTML * 5}</section></main><aside>{COMMENT_HTML}</aside>
        <form><label>Your mail</label><input><button>Join</button></form><footer>{COMMENT_HTML}</footer>""",
    "class names": f"""<div class=cookieNotice>We use cookies on this site. <button>OK</button></div>
        <div id=topMenu>{NAV_LINKS_HTML}</div><div class="layout has-sidebar"><div class=post-body>{ARTICLE_HTML}
        <div class=share-bar><a href=/s>Share</a></div></div><div class=sidebar>{COMMENT_HTML}{NAV_LINKS_HTML}</div></div>
        <div class=comment-list><div class=comment>{COMMENT_HTML}</div></div><div class=site-footer>Daily Post Ltd.</div>""",
    "no names": f"<div class=a1>{NAV_LINKS_HTML}</div><div class=b2>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>&copy; Post</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/i>Imprint</a></table>",
    "advert inside": f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class=ad-slot>{COMMENT_HTML}</div><p>{SECOND_PARAGRAPH}</article>",
    "bare": ARTICLE_HTML,
    "comments inside": f"<article>{ARTICLE_HTML}<section id=comments><h2>Replies</h2>{COMMENT_HTML * 2}</section></article>",
    "vendor names": f"""<div id=acme-consent-sdk><p>We and our partners store data on your device.</p></div>
        <article>{ARTICLE_HTML}<div><span class=advert>Try our new boats</span></div></article>
        <div id=discussion>{f"<div><div><a href=/u>Kim</a></div>{COMMENT_HTML}</div>" * 3}</div>""",
}
# Articles with class names or IDs that resemble boilerplate. All of their text is main text.
BOILERPLATE_LOOKALIKE_LAYOUTS = {
    "classes of the article": f'<article class="post category-social tag-cookies comments-open">{ARTICLE_HTML}</article>',
    "section": f"<article>{ARTICLE_HTML}<section id=discussion><h2>Discussion</h2>{COMMENT_HTML}</section></article>",
    "section without a heading": f"<article>{ARTICLE_HTML}<section id=discussion>{COMMENT_HTML * 2}</section></article>",
    "heading": f'<article>{ARTICLE_HTML}<h2 id="side-effects">Side effects</h2>{COMMENT_HTML}</article>',
    "inline": f'<article>{ARTICLE_HTML}<p>The <span class="share-price">price of 42 euros</span> fell.</p></article>',
    "code": f'<article>{ARTICLE_HTML}<pre><code>n = 1 <span class="hljs-comment"># the first</span></code></pre></article>',
    "only a comment": f'<article>{ARTICLE_HTML}<pre><span class="comment">// nothing to do</span></pre>{COMMENT_HTML}</article>',
    "inline in a box": f"<article>{ARTICLE_HTML}<div><a class=related href=/r>Earlier floods</a> were worse.</div></article>",
    "anchors": f"<main><h1 id=navigation>Navigation</h1>{COMMENT_HTML}<h3 id=comments>Comments</h3><p>{FIRST_PARAGRAPH}</main>",
    "recipe": f"<article>{ARTICLE_HTML}<section id=cookies><h2>Cookies</h2><p>{SECOND_PARAGRAPH}</p></section>{COMMENT_HTML}</article>",
    "table": f"<article>{ARTICLE_HTML}<table class=share-prices><tr><td>Boats<td class=side-note>42 euros</table></article>",
    "quotation": f"<article>{ARTICLE_HTML}<blockquote class=popular-saying>{COMMENT_HTML}</blockquote></article>",
}


@pytest.fixture(scope="module")
def model():
    return standard_extractor()


def test_page_texts_match_sample_articles(spark, data_dir, corpus_sql):
    expected = []
    for page in corpus_sql("FROM pages ORDER BY page_id").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        values(page_texts(spark, data_dir), "page_id", "url", "text", "n_chars")
        == expected
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_across_layouts(model, layout):
    assert extract_page_texts([LAYOUTS[layout]], model) == [
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("name", BOILERPLATE_LOOKALIKE_LAYOUTS)
@pytest.mark.parametrize(
    "page",
    ["{}", f"<nav>{NAV_LINKS_HTML}</nav>{{}}<footer>{COMMENT_HTML}</footer>"],
    ids=["alone", "framed"],
)
def test_preserves_main_text_with_boilerplate_like_names(model, name, page):
    full_text = " ".join(
        re.sub("<[^>]*>", " ", BOILERPLATE_LOOKALIKE_LAYOUTS[name]).split()
    )
    assert extract_page_texts(
        [page.format(BOILERPLATE_LOOKALIKE_LAYOUTS[name])], model
    ) == [full_text]


def test_loads_saved_model_without_refitting(spark, model, tmp_path):
    load_or_fit_extractor(spark, str(tmp_path / "model"), lambda: model)
    loaded_model = load_or_fit_extractor(spark, str(tmp_path / "model"), pytest.fail)
    features = DomForest(generate_labelled_pages(20, seed=5)).features()
    assert (loaded_model.logits(features) == model.logits(features)).all()


def test_decodes_numeric_character_references_of_any_length(model):
    page = f"<article><p>&#{'0' * 5000}65; &#x{'0' * 5000}42; &#{'9' * 5000}; &#1114112; {FIRST_PARAGRAPH}</article>"
    assert extract_page_texts([page], model) == [f"A B \ufffd \ufffd {FIRST_PARAGRAPH}"]


def test_precision_and_recall_on_unseen_synthetic_pages(model):
    forest = DomForest(generate_labelled_pages(300, seed=99))
    predicted = np.array(classify_nodes(forest, model))
    true_positives = (forest.chars * predicted * forest.label).sum()
    assert (
        true_positives > 0.98 * (forest.chars * predicted).sum()
        and true_positives > 0.98 * (forest.chars * forest.label).sum()
    )


def test_handles_entities_whitespace_and_hidden_elements(model):
    page = """<title>Tab</title><article><p>Fish &amp; chi<b>ps</b>&nbsp;&#8364;5 &lt;b&gt;<br>daily.\n\t Really.
        <script>a = "</p>"</script><!-- note --><span hidden>no</span><style>p {}</style><p>Next.</article>"""
    assert extract_page_texts([page], model) == [
        "Fish & chips €5 <b> daily. Really. Next."
    ]


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=9)
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_decode_finds_optimal_consistent_labelling(nodes):
    parents = [choice % max(node, 1) for node, (choice, _) in enumerate(nodes)]
    logits = [logit for _, logit in nodes]
    labellings = product([False, True], repeat=len(nodes))
    consistent = [
        labels
        for labels in labellings
        if all(labels[parent] or not label for label, parent in zip(labels, parents))
    ]
    decoded = tuple(decode(parents, logits))
    assert decoded in consistent and np.dot(decoded, logits) == max(
        np.dot(consistent, logits)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    target = (features[0] > 0.3) != (features[1] > -0.5)
    trees = BoostedTrees.fit(features[:, :4000], target[:4000])
    assert ((trees.logits(features[:, 4000:]) > 0) == target[4000:]).mean() > 0.95


@given(
    st.lists(
        st.sampled_from(
            '< > / ! - [ ] ? &# ; = " p a div <td> </p> <![ <!-- <script>'.split()
            + [" "]
        )
    )
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_handles_malformed_html(model, fragments):
    (text,) = extract_page_texts(["".join(fragments)], model)
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "<script>", "&#99999", "9", "<![", "</", " "]
)
def test_parses_repeated_unterminated_markup_in_linear_time(model, piece):
    assert extract_page_texts(
        [f"<article>{ARTICLE_HTML}</article>&#{piece * 200_000}"], model
    )[0].startswith(f"Flood {FIRST_PARAGRAPH}")


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(frame, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 25_000}</article>"
    nested_page = f"{'<div>' * 20_000}<article><p>{FIRST_PARAGRAPH}"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", ARTICLE_HTML),
        (3, "u", ARTICLE_HTML),
        (4, "u", long_page),
        (5, "u", nested_page),
    ]
    pages_df = frame(
        "page_id bigint, url string, html string",
        [*rows, (6, "u", f"<nav>{NAV_LINKS_HTML}</nav>")],
    )
    extracted_df = extract_main_text(
        pages_df.selectExpr("*", "'mine' AS text", "'mine' AS n_chars"), model
    )
    article_length = len(f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}")
    assert values(extracted_df, "page_id", "n_chars") == [
        (None, 0),
        (1, 0),
        (3, article_length),
        (3, article_length),
        (4, 25_000 * (len(FIRST_PARAGRAPH) + 1) - 1),
        (5, len(FIRST_PARAGRAPH)),
        (6, 0),
    ]
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
