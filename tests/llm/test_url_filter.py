"""Tests for URL rule matching and block propagation through aliases. All URLs are fictitious."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm.queries import URL_RULES, url_verdicts
from tallyfolio.llm.query_sql import URL_VERDICTS_SQL
from tallyfolio.llm.url_filter import classify_urls
from tallyfolio.llm.url_rules import ALLOW, BLOCK, Rule, RuleList, RuleTable
from tests.llm.support import run_duckdb_query, with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_frame(spark, rows, "page_id long, url string, html string")
    )


def make_rules_df(spark, rules):
    return create_small_frame(spark, rules, "verdict string, host string, path string")


def make_canonical_html(target: str) -> str:
    return f'<head><link href="/style.css" rel="stylesheet"><LINK href="{target}" REL=canonical></head>'


def make_meta_refresh_html(target: str) -> str:
    return f"""<meta content="0; URL='{target}'" http-equiv="Refresh">"""


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/17": ("example.org", "/EN/17", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "x://É.com/de/a://b.org/": ("É.com", "/de/a://b.org/", "com/de/", BLOCK),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "http://tie.test/": ("tie.test", "/", "tie.test/", ALLOW),
        "http://a.com/fr/"
        + "x\n" * 50_000: ("a.com", "/fr/" + "x\n" * 50_000, "com/fr/", ALLOW),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, ALLOW)),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    classified_df = classify_urls(
        pages(spark, rows + rows[:1]),
        [*URL_RULES, Rule(BLOCK, "tie.test"), Rule(ALLOW, "tie.test")],
    )
    assert collect_sorted_rows(classified_df) == sorted(
        (page_id, *cases[url], None) for page_id, url, _ in rows + rows[:1]
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(classified_df))


def test_blocks_propagate_to_aliases_but_stop_at_explicit_allow(
    spark, without_broadcasts
):
    rules = [
        Rule(BLOCK, "bad.test"),
        Rule(BLOCK, "mixed.test", "/bad/"),
        Rule(ALLOW, "good.test"),
    ]
    redirect_chain = [
        (
            f"http://hop{n}.test/",
            make_meta_refresh_html(f"https://HOP{n + 1}.test/#top"),
            "bad.test/x",
        )
        for n in range(5)
    ]
    fan_in_cases = [
        (f"http://fan.test/{n}", make_canonical_html("//bad.test/hub"), "bad.test/hub")
        for n in range(150)
    ]
    cases = [
        *redirect_chain,
        *fan_in_cases,
        ("http://hop5.test/", "no tags, but listed as a redirect", "bad.test/x"),
        ("http://www.hop2.test/?utm_source=mail", "", "bad.test/x"),
        (
            "http://mixed.test/a/b/c",
            make_canonical_html("../../bad/1?a=1&amp;b=2"),
            "mixed.test/bad/1?a=1&b=2",
        ),
        ("http://mixed.test/d", make_canonical_html("/bad/2"), "mixed.test/bad/2"),
        ("http://mixed.test/e", make_canonical_html("bad/3"), "mixed.test/bad/3"),
        ("http://mixed.test/f/g", make_canonical_html("bad/4"), None),
        ("http://good.test/", make_canonical_html("http://bad.test/x"), None),
        ("http://mirror.test/", make_canonical_html("http://good.test/"), None),
        ("http://loop.test/a", make_meta_refresh_html("b"), None),
        ("http://loop.test/b", make_meta_refresh_html("a"), None),
        (None, make_canonical_html("http://bad.test/x"), None),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    redirects = [
        ("http://hop5.test/", "http://bad.test/x"),
        (None, "http://bad.test/x"),
    ]
    classified_df = classify_urls(
        pages(spark, rows),
        rules,
        create_small_frame(spark, redirects, "source string, target string"),
    )
    assert collect_sorted_rows(
        classified_df, "page_id", "verdict", "blocked_alias"
    ) == [
        (page_id, BLOCK if alias else ALLOW, alias)
        for page_id, (_, _, alias) in enumerate(cases)
    ]


def test_rule_table_matches_rule_list(spark, without_broadcasts):
    hosts = ["test", "a.test", "b.a.test", "ba.test", "c.b.a.test", "É.test"]
    paths = ["", "/", "/x", "/x/", "/x/é", "/xy/z"]
    rules = random.Random(0).choices(
        [Rule(*fields) for fields in product((ALLOW, BLOCK), hosts, paths[1:])], k=30
    )
    rules += [Rule(BLOCK, "TIE.test", ""), Rule(ALLOW, "tie.test", "")]
    host_path_pairs = list(
        product(
            [*hosts, "", "other", "tie.test", "x." * 5000 + "a.test"],
            [*paths, "/x" * 5000],
        )
    )
    input_df = create_small_frame(
        spark, host_path_pairs + host_path_pairs[:3], "host string, path string"
    )
    table_results, list_results = (
        collect_sorted_rows(
            rule_set.apply(input_df, col("host"), col("path")).select(
                "host", "path", "ruling.*"
            )
        )
        for rule_set in (RuleTable(make_rules_df(spark, rules)), RuleList(rules))
    )
    assert table_results == list_results
    assert {row[-1] for row in table_results} == {ALLOW, BLOCK, None}


def test_blocks_from_large_rule_table_propagate_to_aliases(spark):
    rules = [Rule(BLOCK, "forum.test", f"/user/{n}/") for n in range(0, 100_000, 2)] + [
        Rule(ALLOW, "good.test")
    ]
    rows = [
        (0, "http://forum.test/user/42/posts", None),
        (1, "http://forum.test/user/43/posts", None),
        (2, "http://copy.test/", make_canonical_html("//forum.test/user/8/")),
        (3, "http://good.test/", make_canonical_html("//forum.test/user/8/")),
    ]
    classified_df = classify_urls(
        pages(spark, rows), make_rules_df(spark, rules), implied_links=False
    )
    assert collect_sorted_rows(classified_df, "page_id", "rule", "verdict") == [
        (0, "forum.test/user/42/", BLOCK),
        (1, None, ALLOW),
        (2, None, BLOCK),
        (3, "good.test/", ALLOW),
    ]
    with pytest.raises(ValueError):
        RuleTable(make_rules_df(spark, [(BLOCK, None, "/")]))


def test_accepts_empty_inputs_and_rejects_invalid_rule(spark):
    assert classify_urls(pages(spark, []), []).isEmpty()
    with pytest.raises(ValueError):
        classify_urls(pages(spark, []), [Rule("deny", "bad.test")])


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        url_verdicts(spark, data_dir),
        run_duckdb_query(URL_VERDICTS_SQL, data_dir, "pages"),
    )
