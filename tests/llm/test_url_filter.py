"""Test the wildcard automaton against equivalent regular expressions. All URLs are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from brandwise.llm import queries, queries_sql
from brandwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    WildcardAutomaton,
    bare_host_and_path,
    apply_url_rules,
)
from brandwise.session import BROADCAST_BYTES, overridden
from tests.llm.support import (
    assert_matches_corpus_sql,
    assert_passed_through,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows, final_plan, create_df


def glob_to_regex(glob: str) -> str:
    wildcards = {"?": "[^/]", "*": "[^/]*", "**": ".*"}
    return "".join(
        wildcards.get(token[:2], re.escape(token))
        for token in re.findall(r"\*+|.", glob)
    )


@given(
    st.lists(st.text("aé/*?", max_size=7), max_size=60),
    st.lists(st.text("aéz/*\U0001f35c", max_size=8)),
)
def test_returns_first_matching_glob(globs, inputs):
    expected = [
        next(
            (n for n, glob in enumerate(globs) if re.fullmatch(glob_to_regex(glob), s)),
            -1,
        )
        for s in inputs
    ]
    assert WildcardAutomaton(globs).first_match(inputs).tolist() == expected


def test_globs_can_span_multiple_bitset_words():
    globs = [f"{'a' * length}*{length}!" for length in range(200, 0, -1)]
    inputs = [f"{'a' * length}--{length}!" for length in range(200, 0, -1)]
    assert WildcardAutomaton(globs).first_match([*inputs, "a" * 300]).tolist() == [
        *range(200),
        -1,
    ]


def test_applies_longest_matching_rule_to_edge_case_urls(spark, tmp_path):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com/",
            "http://telecom/",
            "http://.com/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x",
            "http://example.com/EN/",
            "http://a.b.example.com/en/?x#y",
        ),
        *(
            "http://notexample.com/en/",
            "http://example.com/en",
            "http://example.com:80/en/",
            "http://É.NET/es/é",
        ),
        *(
            "http://x.org/a.net/es/",
            "http://x.org?u=http://a.net/es/",
            "http://x.net#/fr/",
            "a://b://c.net/fr/",
        ),
        *(
            "http://a\n.net/fr/\n",
            "http://*.net/fr/*",
            "http://x.net/fr/" + "long/" * 4000,
        ),
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(n, url, None) for n, url in enumerate(urls)]
    )
    assert_matches_corpus_sql(
        queries.url_verdicts(spark, data_dir), queries_sql.URL_VERDICTS, data_dir
    )


def test_handles_wildcards_ties_duplicate_rows_and_extra_columns(spark):
    rules = [
        UrlRule(BLOCK, "*casino*.test"),
        UrlRule(BLOCK, "*", "/**.exe"),
        UrlRule(ALLOW, "Docs.test", "/v?/"),
        UrlRule(BLOCK, "docs.test", "/?2/"),
    ]
    expected = [
        ("http://m.big-casino-7.test/", "*casino*.test/", BLOCK),
        ("http://x.test/casino.test/", None, BLOCK),
        ("http://x.test/a/b.exe", "*/**.exe", BLOCK),
        ("http://docs.test/v1/", "Docs.test/v?/", ALLOW),
        *[("http://docs.test/v2/", "docs.test/?2/", BLOCK)] * 2,
    ]
    pages = with_clashing_columns(
        create_df(spark, [row[:1] for row in expected], "url string")
    )
    result = apply_url_rules(pages, rules, otherwise=BLOCK)
    assert_rows(result.select("url", "rule", "verdict"), expected)
    assert_passed_through(result, replaced=["path"])
    assert "Exchange" not in final_plan(result)
    assert {row.verdict for row in apply_url_rules(pages, []).collect()} == {ALLOW}


def test_strict_canonicalization_strips_userinfo_ports_and_repeated_slashes(spark):
    urls = [
        "http://ok.test@Bad.Test.:8080//en//x",
        "http://bad.test/en/",
        "http://bad.test@ok.test",
        None,
    ]
    pages = create_df(spark, zip(urls), "url string")
    rules = [UrlRule(BLOCK, "bad.test", "/en/")]
    result = apply_url_rules(pages, rules, canonical=bare_host_and_path).select(
        "host", "path", "verdict"
    )
    expected = [
        ("bad.test", "/en/x", BLOCK),
        ("bad.test", "/en/", BLOCK),
        ("ok.test", "/", ALLOW),
        ("", "/", ALLOW),
    ]
    assert_rows(result, expected)


def test_rejects_malformed_and_oversized_rules(spark):
    with pytest.raises(ValueError, match="not a host"):
        UrlRule(BLOCK, "example.com/en")
    with overridden(spark, {BROADCAST_BYTES.key: 10}), pytest.raises(
        ValueError, match="exceed"
    ):
        apply_url_rules(
            create_df(spark, [], "url string"), [UrlRule(BLOCK, "example.com")]
        )
