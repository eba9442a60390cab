"""Tests for wrapper induction, using synthetic sites with known article text."""

import html
import re

import pytest

from lapledger.llm import html_extraction, queries
from lapledger.llm.dom import parse_page
from lapledger.llm.html_extraction import assign_cohorts, extract_main_text
from lapledger.llm.wrappers import Shape, Wrapper, simple_tree_matching
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    make_prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.datasets import fork_session

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOTICE = "Sign up for more like this."


def contents(*pages):
    return Wrapper([parse_page(page) for page in pages]).contents()


def article(seed):
    return [
        make_prose(seed, 4),
        *(make_prose(100 * seed + i, 25) for i in range(2 + seed % 4)),
    ]


def unmarked_page(seed):
    """Build a page with no semantic markup identifying the article, and more boilerplate than article text."""
    title, *paragraphs = article(seed)
    banner = "<div><ul><li>Sale ends soon</ul></div>" if seed % 2 else ""
    return (
        f"<body>{banner}<div><div>Our site</div><div><p>{make_prose(-1, 400)}</p></div></div>"
        f"<div><h2>{title}</h2>{''.join(f'<p>{text}' for text in paragraphs)}<p>{NOTICE}</div>"
        f"<div><table><tr><td>Visitor {seed}<td>All rights reserved</table></div>"
    )


def make_simple_page(texts, extra_html="", tag="article"):
    return f"<div>Our site</div><{tag}>{''.join(f'<p>{text}</p>' for text in texts)}{extra_html}</{tag}>"


def test_tree_matching_preserves_order_and_prefers_larger_common_subtree():
    def make_node(tag, *children):
        return Shape(tag, "", children)

    left = make_node(
        "body",
        make_node("div"),
        make_node("div", make_node("h1"), make_node("p")),
        make_node("ul"),
    )
    right = make_node("body", make_node("ul"), make_node("div", make_node("p")))
    assert simple_tree_matching(left, right, {}) == (6, {1: 1})


def test_infers_template_without_markup_hints():
    assert contents(*map(unmarked_page, range(8))) == [
        article(seed) for seed in range(8)
    ]
    assert contents(unmarked_page(0)) != [article(0)]


def test_duplicate_pages_are_not_treated_as_template():
    seeds = [0] * 40 + [1, 2, 3, 4]
    assert contents(*map(unmarked_page, seeds)) == list(map(article, seeds))


def test_near_duplicates_keep_shared_paragraphs():
    articles = [[*article(3), f"Edition {i}"] for i in range(10)]
    pages = [
        f"<div>Our site</div><article>{''.join(f'<p>{text}' for text in blocks)}</article>"
        for blocks in articles
    ]
    assert contents(*pages) == articles


def make_original_and_near_duplicates(tag):
    """Build cases for an original page and ten near-duplicates that each contain all of its text."""
    articles = [article(3), *([*article(3), f"Edition {i}"] for i in range(10))]
    return [(make_simple_page(blocks, tag=tag), blocks) for blocks in articles]


def make_near_duplicates_with_list(n_edits):
    """Build cases for twelve distinct articles and six near-duplicates, the only pages with a subheading and list."""
    cases = [
        (make_simple_page(article(seed), f"<p>{NOTICE}"), article(seed))
        for seed in range(10, 22)
    ]
    for i in range(6):
        blocks = [
            " ".join(
                apply_random_edits(make_prose(seed, 60), 10 * i + seed, n_edits).split()
            )
            for seed in range(5)
        ]
        blocks.append(f"Edition {i}")
        page = make_simple_page(
            blocks, f"<h2>Steps</h2><ul><li>One<li>Two</ul><p>{NOTICE}"
        )
        cases.append((page, [*blocks, "Steps", "One", "Two"]))
    return cases


def assert_contents(cases):
    assert contents(*(page for page, _ in cases)) == [blocks for _, blocks in cases]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_original_of_near_duplicates_keeps_article_text(tag):
    assert_contents(make_original_and_near_duplicates(tag))
    assert_contents(
        [
            (make_simple_page(blocks, tag=tag), blocks)
            for blocks in (article(3), article(3), article(3) + article(7))
        ]
    )


@pytest.mark.parametrize("n_edits", [0, 2])
def test_near_duplicates_keep_lists_and_subheadings(n_edits):
    assert_contents(make_near_duplicates_with_list(n_edits))


def test_removes_notice_when_most_pages_are_near_duplicates():
    articles = [
        *([*article(3), f"Edition {i}"] for i in range(40)),
        *map(article, range(10, 15)),
    ]
    assert_contents(
        [(make_simple_page(blocks, f"<p>{NOTICE}"), blocks) for blocks in articles]
    )


def make_split_article_cases(title_tag):
    cases = []
    for seed in range(6):
        title = make_prose(seed, 4)
        lead = make_prose(50 + seed, 20)
        ending = make_prose(70 + seed, 8)
        body = [make_prose(100 * seed + i, 30) for i in range(100, 110)]
        page = (
            f"<div>Our site</div><div class=top><{title_tag}>{title}</{title_tag}></div><div class=lead>{lead}</div>"
            f"<div class=text><p>{'<p>'.join(body)}</div><div class=end><p>{ending}</div>"
            f"<div class=more><p><a href=x>{make_prose(90 + seed, 20)}</a><p>{NOTICE}</div><div id=hits>Visitor {seed}</div>"
        )
        cases.append((page, [title, lead, *body, ending]))
    return cases


@pytest.mark.parametrize("title_tag", ["h1", "span"])
def test_keeps_title_and_prose_adjacent_to_article_body(title_tag):
    assert_contents(make_split_article_cases(title_tag))


def test_removes_tagged_boilerplate_even_when_text_varies():
    def make_page(seed):
        return (
            f"<div class='layout has-sidebar'><header><h1>Site {seed}</h1></header><nav><a>Menu {seed}</a></nav>"
            f"<main><article><header><h1>Title {seed}</h1></header><p>Text {seed}</p><div class=adSlot>Buy {seed}</div>"
            f"<ul><li>Point {seed}<li><a href=x>Link {seed}</a></ul></article>"
            f"<section id=comments><article><p>{make_prose(seed, 200)}</article></section></main>"
            f"<aside>See {seed}</aside><form>Name {seed}</form><p hidden>Secret {seed}<footer>Day {seed}</footer></div>"
        )

    assert contents(make_page(1), make_page(2))[1] == [
        "Title 2",
        "Text 2",
        "Point 2",
        "Link 2",
    ]


def test_topic_classes_and_anchor_ids_are_not_treated_as_boilerplate():
    page = (
        "<article class='post tag-cookies category-menu'><h2 id=related-work>Related work</h2><p>One"
        "<section id=social-history><p>Two</section><section id=reader-comments><p>First!</section></article>"
    )
    assert contents(page) == [["Related work", "One", "Two"]]


def test_removes_hidden_text_and_inline_ads():
    page = (
        "<p>One <span class=ad>Buy <span>now</span>!</span>two<b hidden>no</b><img class=ad> three"
        "<p class=note style='color: red; DISPLAY: none'>no<p class=note hidden>no<p>four"
    )
    assert contents(page) == [["One two three", "four"]]


def test_keeps_article_after_unclosed_form_control():
    page = "<head><noscript>no</head><div><button><div>Go</div>no</div><article><p>Text</article>"
    assert contents(page) == [["Text"]]


def test_repeated_elements_with_unique_ids_share_one_template_slot():
    def make_page(seed):
        rows = (
            f"<div id='{make_prose(3000 * seed + row, 4)}'>Row {row} of {seed}</div>"
            for row in range(3000)
        )
        return f"<article>{''.join(rows)}</article>"

    assert contents(*map(make_page, range(4))) == [
        [f"Row {row} of {seed}" for row in range(3000)] for seed in range(4)
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("plain  text", ["plain text"]),
        ("<p>a &amp;lt; b &#233;&#x1F642;\n\t c&nbsp;d</p>", ["a &lt; b é🙂 c d"]),
        ("<p><b>un<i>closed<br>line<br><p>next", ["unclosed line", "next"]),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><p>yes",
            ["yes"],
        ),
        ("</div>a</p>b<![odd]>c<svg><title>x</svg> 1 < 2", ["a", "bc 1 < 2"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=[
        "plain",
        "references",
        "unclosed",
        "invisible",
        "stray",
        "deep",
        "huge reference",
    ],
)
def test_handles_malformed_markup(markup, blocks):
    assert contents(markup) == [blocks]


def test_handles_large_host_and_edge_case_rows(spark):
    long_blocks = [make_prose(seed, 20) for seed in range(5000)]
    cases = [
        (
            seed,
            f"https://Big.test/{seed}",
            unmarked_page(seed),
            "\n\n".join(article(seed)),
        )
        for seed in range(200)
    ]
    cases += [
        cases[0],
        (300, "https://big.test/null", None, ""),
        (301, "https://big.test/empty", "", ""),
        (302, None, "<p>no address<p>shared", "no address\n\nshared"),
        (None, "nonsense", "<p>no id<p>shared", "no id\n\nshared"),
        (
            303,
            "https://long.test/",
            "<p>".join(["", *long_blocks]),
            "\n\n".join(long_blocks),
        ),
    ]
    input_df = add_conflicting_columns(
        make_df(spark, [case[:3] for case in cases], PAGE_SCHEMA),
        "text",
        "host",
        "tree",
    )
    assert_same_rows(
        extract_main_text(input_df, cohort_pages=32),
        [(*case[:2], case[3]) for case in cases],
    )


def test_heavily_duplicated_row_is_spread_across_cohorts(spark):
    seeds = [*range(200), *[7] * 400]
    rows = [(None, f"https://big.test/{seed}", unmarked_page(seed)) for seed in seeds]
    input_df = make_df(spark, rows, PAGE_SCHEMA).repartition(8)

    assert (
        max(
            n_rows
            for _, n_rows in assign_cohorts(input_df, 64)
            .groupBy("cohort")
            .count()
            .collect()
        )
        < 200
    )
    expected = [
        (None, f"https://big.test/{seed}", "\n\n".join(article(seed))) for seed in seeds
    ]
    assert_same_rows(extract_main_text(input_df), expected)


def assert_host_extraction(spark, cases, **options):
    rows = [
        (page_id, f"https://big.test/{page_id}", page)
        for page_id, (page, _) in enumerate(cases)
    ]
    expected = [
        (*row[:2], "\n\n".join(blocks))
        for row, (_, blocks) in zip(rows, cases, strict=True)
    ]
    assert_same_rows(
        extract_main_text(make_df(spark, rows, PAGE_SCHEMA), **options), expected
    )


def make_rare_template_cases():
    """Build cases for a host where four articles include a notice and three others use a different layout."""
    cases = [
        (
            make_simple_page(article(seed), f"<div>{NOTICE}</div>" * (seed < 4)),
            article(seed),
        )
        for seed in range(600)
    ]
    for seed in range(600, 603):
        cases.append(
            (
                f"<table><tr><td><pre>{make_prose(-1, 400)}</pre><td><p>{'<p>'.join(article(seed))}",
                article(seed),
            )
        )
    return cases


def test_infers_rare_templates_across_cohorts(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "LAYOUTS_PER_MERGE", 2)
    assert_host_extraction(spark, make_rare_template_cases())


def test_duplicates_with_different_markup_count_once_across_cohorts(spark):
    cases = [
        (make_simple_page(article(seed), f"<p>{NOTICE}"), article(seed))
        for seed in range(1, 30)
    ]
    for css_class in "abcdefghij":
        cases.append(
            (
                make_simple_page(
                    article(0), f"<p>{NOTICE}<ul class={css_class}><li>Point</ul>"
                ),
                [*article(0), "Point"],
            )
        )
    assert_host_extraction(spark, cases, cohort_pages=2)


def test_near_duplicates_count_once_across_cohorts(spark):
    cases_by_host = {
        "one": make_original_and_near_duplicates("article"),
        "two": make_original_and_near_duplicates("div"),
        "three": make_near_duplicates_with_list(2),
    }
    cases = [
        (None, f"https://{host}.test/", *case)
        for host, host_cases in cases_by_host.items()
        for case in host_cases
    ]
    actual_df = extract_main_text(
        make_df(spark, [case[:3] for case in cases], PAGE_SCHEMA), cohort_pages=2
    )
    assert_same_rows(actual_df, [(*case[:2], "\n\n".join(case[3])) for case in cases])


def test_texts_are_not_shuffled_when_auto_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "PAGES_PER_LOT", 4, raising=False)
    session = fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (seed, f"https://big.test/{seed}", unmarked_page(seed))
        for seed in (*range(60), 7, 7)
    ]

    actual_df = extract_main_text(make_df(session, rows, PAGE_SCHEMA), cohort_pages=8)

    post_shuffle_plan, *pre_shuffle_plans = get_physical_plan(actual_df).split(
        "Exchange"
    )
    assert re.search("FileScan.*texts", post_shuffle_plan) and "texts" not in "".join(
        pre_shuffle_plans
    )
    assert_same_rows(
        actual_df, [(seed, url, "\n\n".join(article(seed))) for seed, url, _ in rows]
    )
    assert session.catalog.listTables() == []


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_sample_texts_match_article_elements(sample):
    expected = []
    for page in sample.records("pages"):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append(
            (
                page["page_id"],
                page["url"],
                text := "\n\n".join(filter(None, texts)),
                len(text),
            )
        )
    assert_same_rows(queries.page_texts(sample.spark, sample.folder), expected)
