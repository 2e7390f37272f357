"""Tests for URL filtering rules. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staffspan.llm.queries import SITE_RULES
from staffspan.llm.url_rules import (
    BLOCK,
    GlobAutomaton,
    build_glob_rule,
    apply_url_rules,
    build_site_rules,
)
from tests.llm.corpus import assert_input_columns_preserved, with_colliding_columns


def match_glob(glob, url):
    host, slash, path = glob.partition("/")
    host_regex = host.replace("?", "[^/]").replace("*", "[^/]*")
    return re.fullmatch(
        host_regex + slash + path.replace("?", ".").replace("*", ".*"), url
    )


def collect_url_verdicts(spark, urls, rules, **options):
    pages = spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))
    rows = apply_url_rules(
        with_colliding_columns(pages, "host", "verdict"), rules, **options
    ).collect()
    if rows:
        assert_input_columns_preserved(rows)
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abé/*?", max_size=7), max_size=40),
    st.lists(st.text("abé😀/", max_size=8), max_size=20),
)
def test_automaton_matches_regex_reference(globs, urls):
    actual = GlobAutomaton([[glob] for glob in globs]).first_match(
        pa.array(urls, pa.string())
    )
    matches_per_url = (
        [n for n, glob in enumerate(globs) if match_glob(glob, url)] for url in urls
    )
    assert actual.tolist() == [
        min(indices, default=len(globs)) for indices in matches_per_url
    ]


def test_glob_can_span_multiple_state_words():
    automaton = GlobAutomaton(
        [["a" * 150 + "*z"], *([f"host{n}.test"] for n in range(500))]
    )
    urls = pa.array(
        ["a" * 160 + "z", "a" * 149 + "z", "host499.test", "host1.testhost2.test"]
    )
    assert automaton.first_match(urls).tolist() == [0, 501, 500, 501]


def test_longest_site_rule_takes_precedence(spark):
    expected = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "x://EXAMPLE.com/en/a?b=/c#d": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "x://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
        "x://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "x://a.org?to=x://b.net/fr/": ("a.org", "", None, "allow"),
    }
    assert collect_url_verdicts(
        spark, list(expected), build_site_rules(SITE_RULES)
    ) == list(expected.values())


def test_invalid_urls_get_default_verdict_and_long_urls_are_not_truncated(spark):
    path = "/a" * 20_000 + ".exe"
    urls = [None, "", "a.org/b.exe", "a.org/b.exe", f"x://a.org{path}"]
    assert collect_url_verdicts(
        spark, urls, [build_glob_rule("allow", "*.ORG/*.exe")], default=BLOCK
    ) == [
        *[("", "", None, "block")] * 4,
        ("a.org", path, "*.ORG/*.exe", "allow"),
    ]


def test_accepts_empty_input_or_rules_and_rejects_invalid_verdict(spark):
    assert collect_url_verdicts(spark, [], build_site_rules(SITE_RULES)) == []
    assert collect_url_verdicts(spark, ["x://a.org"], []) == [
        ("a.org", "", None, "allow")
    ]
    with pytest.raises(ValueError, match="must allow or block"):
        build_glob_rule("maybe", "*")
