"""Tests for URL filtering rules and alias resolution. All URLs are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from fundlens.llm import queries
from fundlens.llm.urls import extract_alias_links, apply_url_rules, create_rule_table
from tests.llm import corpus
from tests.llm.corpus import collect_multiset


def pages(spark, rows):
    return corpus.make_dataframe(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def canonical(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def expected_rule_match(
    page_id: int | None, url: str | None, rules=queries.URL_RULES
) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(suffix + prefix), suffix + prefix, action)
        for action, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, default=(0, None, "allow"))[1:],
        None,
    )


def test_query_matches_brute_force_without_python_udfs(spark, small_dir):
    rows = corpus.read_stored_rows(small_dir, "pages", "page_id", "url")
    result_df = queries.url_verdicts(spark, small_dir)
    assert collect_multiset(result_df) == Counter(
        expected_rule_match(*row) for row in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", corpus.get_executed_plan(result_df)
    )


def test_edge_case_rows(spark):
    urls = [None, "", "example.com/en/", "://", "http://COM", "x://Example.COM/en/?a#b"]
    urls += [
        "http://a.www.example.com/en/1",
        "http://awww.example.com/en/",
        "http://É.net/ES/",
    ]
    urls += ["http://notexample.com/en/", "http://a.net:80/es/", "http://a.net?x=/es/"]
    urls += [
        "http://a.org/?to=http://a.net/es/",
        "\nhttp://a\n.net/fr/\n",
        "http://a.net./fr/",
    ]
    urls += ["http://" + "a." * 50_000 + "net/fr/" + "b" * 100_000]
    rows = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    pages_df = pages(spark, rows)
    result_df = apply_url_rules(
        pages_df,
        create_rule_table(spark, queries.URL_RULES),
        extract_alias_links(pages_df),
    )
    assert collect_multiset(result_df) == Counter(
        expected_rule_match(*row) for row in rows
    )


def test_longest_match_takes_precedence_with_many_rules_per_host(spark):
    rules = [
        ("block" if n % 3 else "allow", "blogs.test", f"/{n}") for n in range(30_000)
    ]
    rules += [("block", "test", ""), ("allow", "editorial.blogs.test", "/1")]
    hosts = ["blogs.test", "editorial.blogs.test", "other.test"]
    rows = [(n, f"http://{hosts[n % 3]}/{n**3}/post") for n in range(90)]
    rows += [(90, "http://blogs.test"), (91, "http://blogs.test/about")]
    rules_df = corpus.make_dataframe(
        spark, rules, action=pa.string(), host=pa.string(), path=pa.string()
    )
    pages_df = pages(spark, rows)
    result_df = apply_url_rules(pages_df, rules_df, extract_alias_links(pages_df))
    assert collect_multiset(result_df) == Counter(
        expected_rule_match(*row, rules) for row in rows
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, no_broadcast):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "GOOD.test", "/"),
    ]
    rows = [
        (
            1,
            "http://a.test/1",
            '<meta http-equiv="refresh" content="0; url=//b.test/2#top">',
        ),
        (
            2,
            "https://B.test/2?utm_source=x",
            canonical("http://bad.test/never-crawled"),
        ),
        (3, "http://good.test/3", canonical("http://a.test/1")),
        (4, "http://www.bad.test/4", canonical("http://c.test")),
        (5, "http://c.test/", None),
        (6, "http://d.test/6", canonical("/7")),
        (7, "http://d.test/7", canonical("6")),
        (8, "http://b.test/2?page=2", ""),
        *(
            (key, f"http://hub.test/{key}", canonical("http://a.test/1"))
            for key in range(10, 200)
        ),
    ]
    pages_df = pages(spark, rows)
    result_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules), extract_alias_links(pages_df)
    )
    expected = dict.fromkeys(
        [1, 2, *range(10, 200)], ("block", "bad.test/never-crawled")
    )
    expected |= {4: ("block", None), 5: ("block", "www.bad.test/4")}
    expected |= dict.fromkeys([3, 6, 7, 8], ("allow", None))
    assert {
        row.page_id: (row.verdict, row.blocked_alias) for row in result_df.collect()
    } == expected


def test_alias_links_resolve_to_absolute_urls(spark):
    targets = {
        canonical("../../x/./y?a=1&amp;b=2"): "http://a.test/x/y?a=1&b=2",
        canonical("../../../z"): "http://a.test/z",
        canonical("?q"): "http://a.test/p/q/r?q",
        "<LINK href='s' data-x=1 REL=canonical>": "http://a.test/p/q/s",
        "<meta content=\"5;URL='https://b.test/'\" http-equiv=Refresh>": "https://b.test/",
    }
    ignored = [
        f"<!-- {canonical('/old')} -->",
        '<meta http-equiv="refresh" content="30">',
    ]
    ignored += [
        '<link rel="stylesheet" href="/canonical">',
        "<link " * 20_000,
        canonical(""),
    ]
    pages_df = pages(
        spark, [(1, "http://a.test/p/q/r?old", html) for html in [*targets, *ignored]]
    )
    assert sorted(
        row.target for row in extract_alias_links(pages_df).collect()
    ) == sorted(targets.values())


def test_empty_tables_and_unknown_actions(spark):
    empty_df = pages(spark, [])
    assert (
        apply_url_rules(
            empty_df, create_rule_table(spark, []), extract_alias_links(empty_df)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(
            empty_df,
            create_rule_table(spark, [("deny", "com", "/")]),
            extract_alias_links(empty_df),
        )
