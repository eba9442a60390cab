"""Test the glob automaton against regular expressions, and the filter rules on synthetic URLs."""

import random
import re

import pyarrow as pa

from lapledger.llm import queries
from lapledger.llm.url_filter import (
    UNWANTED_HOST_WORDS,
    GlobAutomaton,
    build_host_word_rules,
    classify_urls,
    build_site_rules,
)
from tests.llm.corpus import make_df, add_conflicting_columns
from tests.support.compare import assert_same_rows, get_physical_plan

PAGE_SCHEMA = "page_id bigint, url string"
WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


def glob_to_regex(glob):
    tokens = re.findall(r"\\.|\*+|.", glob)
    return "".join(
        WILDCARDS.get(token) or (".*" if token[0] == "*" else re.escape(token[-1]))
        for token in tokens
    )


def test_multiword_automaton_finds_first_matching_glob():
    for seed in range(30):
        rng = random.Random(seed)
        tokens = [*"aabbé/.", "*", "**", "?", r"\*"]
        globs = [
            "a" * 70 + "*b",
            *(
                "".join(rng.choices(tokens, k=rng.randint(0, 9)))
                for _ in range(3 * seed)
            ),
        ]
        texts = [
            "a" * 90 + "b",
            *(
                "".join(rng.choices("aabbé/.*", k=rng.randint(0, 8)))
                for _ in range(300)
            ),
        ]
        patterns = [re.compile(glob_to_regex(glob)) for glob in globs]
        expected = [
            next(
                (i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), -1
            )
            for text in texts
        ]
        assert (
            GlobAutomaton(globs)
            .first_match(pa.array(texts, pa.large_binary()))
            .tolist()
            == expected
        )


def test_classifies_edge_case_urls(spark):
    long_path = "/es/" + "x" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?q=/es/", "example.org", "", None, "allow"),
        (
            "HTTP://Ä.Example.ORG/es/A\n#b",
            "Ä.example.org",
            "/es/A\n",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://a.test/x.com/de/?u=http://b", "a.test", "/x.com/de/", None, "allow"),
        ("://com/de/", "com", "/de/", "com/de/", "block"),
        (
            "http://ads-1.example.com/fr/",
            "ads-1.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("http://ads-1.example.net/", "ads-1.example.net", "/", "*ads*", "block"),
        (
            "http://roads.example.net/a.ads.b",
            "roads.example.net",
            "/a.ads.b",
            None,
            "allow",
        ),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    rows = [*enumerate(cases), (3, cases[3]), (None, cases[5])]
    input_df = add_conflicting_columns(
        make_df(spark, [(page_id, case[0]) for page_id, case in rows], PAGE_SCHEMA),
        "host",
        "rule",
        "ruling",
    )
    result_df = classify_urls(
        input_df, [*build_site_rules(queries.SITE_VERDICTS), *build_host_word_rules()]
    )
    assert_same_rows(result_df, [(page_id, *case[1:]) for page_id, case in rows])


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = build_site_rules([("allow", "b.test/"), ("block", "test/ab")])
    assert (
        classify_urls(make_df(spark, [(1, "http://b.test/abc")], PAGE_SCHEMA), rules)
        .first()
        .verdict
        == "block"
    )


def test_empty_rules_use_default_and_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            make_df(spark, [(1, "http://b.test/")], PAGE_SCHEMA), [], default="block"
        )
        .first()
        .verdict
        == "block"
    )
    assert (
        classify_urls(
            make_df(spark, [], PAGE_SCHEMA), build_host_word_rules()
        ).collect()
        == []
    )


def test_sample_verdicts_match_reference_without_shuffle(sample):
    expected = []
    for page in sample.records("pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        fallback_verdict = (
            "block"
            if set(re.split("[.-]", host)) & set(UNWANTED_HOST_WORDS)
            else "allow"
        )
        matching_rules = [
            (len(site), site, site_verdict)
            for site_verdict, site in queries.SITE_VERDICTS
            if f".{host}".endswith("." + site.partition("/")[0])
            and path.startswith(site[site.index("/") :])
        ]
        expected.append(
            (
                page["page_id"],
                host,
                path,
                *max(matching_rules, default=(0, None, fallback_verdict))[1:],
            )
        )
    result_df = queries.url_verdicts(sample.spark, sample.folder)
    assert_same_rows(result_df.drop("host_word"), expected)
    assert "Exchange" not in get_physical_plan(result_df)
