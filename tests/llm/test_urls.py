from urllib.parse import urljoin

import duckdb

from oddsift.llm import queries, statements
from oddsift.llm.urls import extract_aliases, apply_url_rules, create_rule_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, table

PAGES_SCHEMA = "page_id long, url string, html string"


def stated(pages_df):
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    relation = connection.sql(statements.URL_POLICY_SQL)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def judged(spark, page_rows, aliases=(), rules=queries.URL_RULES):
    pages_df = with_conflicting_columns(table(spark, page_rows, PAGES_SCHEMA))
    return apply_url_rules(
        pages_df,
        create_rule_table(spark, rules),
        table(spark, aliases, "source string, target string"),
    )


def test_evaluates_sample_pages_without_python_udfs(spark, samples):
    verdicts_df = queries.evaluate_crawl_policy(spark, samples)
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Python", "Arrow", "RDD")
    )
    assert_same_rows(verdicts_df, stated(queries.read_table(spark, samples, "pages")))


def test_edge_case_urls_match_reference_sql(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "HTTP://WWW.Example.COM/en/x?q=/a#b",
        "http://a.www.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com?next=http://a.net/es/",
        "http://example.com:80/en/",
        "http://É.net/es/\nline",
        "http://" + "a." * 50_000 + "net/fr/" + "x" * 100_000,
    ]
    rows = [*enumerate(urls), (5, urls[5]), (None, urls[6])]
    assert_same_rows(judged(spark, rows), stated(table(spark, rows, PAGES_SCHEMA)))


def test_blocks_propagate_to_all_aliases_unless_explicitly_allowed(spark):
    aliases = [
        ("http://a.org/1#top", "https://B.org"),
        ("http://b.org/", "http://gone.net/es/1"),
        ("http://gone.net/es/1", "http://www.example.com/en/1"),
        ("http://c.org/1", "http://www.example.com/en/1"),
        ("http://d.org/1", "http://e.org/1"),
        ("http://e.org/1", "http://d.org/1"),
        (None, "http://gone.net/es/1"),
        ("no host", "http://gone.net/es/1"),
    ]
    expected = {
        "http://a.org/1": ("block", "gone.net/es/1"),
        "http://c.org/1": ("block", "gone.net/es/1"),
        "http://www.example.com/en/1": ("allow", None),
        "http://a.org/1?other": ("allow", None),
        "http://d.org/1": ("allow", None),
        "no host": ("allow", None),
        None: ("allow", None),
    }
    rows = sorted(judged(spark, enumerate(expected), aliases).collect())
    assert [(row.verdict, row.blocked_alias) for row in rows] == list(expected.values())


def test_allow_takes_precedence_among_equal_length_rules(spark):
    rules = [
        ("block", "a.org", "/"),
        ("allow", "org", "/xy"),
        ("block", None, "/"),
        ("other", "a.org", "/xyz"),
    ]
    rows = sorted(
        judged(
            spark, enumerate(["http://a.org/xyz", "http://a.org/x"]), rules=rules
        ).collect()
    )
    assert [(row.rule, row.verdict) for row in rows] == [
        ("org/xy", "allow"),
        ("a.org/", "block"),
    ]


def test_extracts_and_resolves_aliases_from_html(spark):
    base_url = "https://a.org/x/y/page?old=1"
    targets = [
        "http://b.org/z",
        "//c.org/z",
        "/z",
        "z",
        "../z/./w",
        "../../../z",
        "..",
        "?new=2",
    ]
    tags = [
        *(f'<link rel="canonical" href="{target}">' for target in targets),
        "<LINK HREF='/q?a=1&amp;b=2' REL=Canonical />",
        '<meta content="0; URL=\'/moved\'" http-equiv="Refresh">',
        '<link rel="stylesheet" href="/no"><link rel="canonical" href="#no"><meta name="x" content="0; url=/no">',
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>',
        None,
    ]
    actual = (
        extract_aliases(
            table(spark, [(1, base_url, html) for html in tags], PAGES_SCHEMA)
        )
        .dropna()
        .collect()
    )
    expected = [
        urljoin(base_url, target) for target in (*targets, "/q?a=1&b=2", "/moved")
    ]
    assert sorted(row.target for row in actual) == sorted(expected)


def test_handles_empty_pages_and_empty_rules(spark):
    assert judged(spark, []).collect() == []
    assert judged(spark, [(1, "http://a.net/es/")], rules=[]).first().verdict == "allow"
