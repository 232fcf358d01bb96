import re

import pytest

from rankfactor.llm import queries
from rankfactor.llm.urls import filter_urls, apply_bloom_filter, build_rule_table
from rankfactor.sources.tables import small_table
from tests.llm.corpus import rows_by, stored, with_conflicting_columns

# Synthetic edge-case URLs.
URLS = [
    None,
    "",
    "example.net/en/",
    "http://net",
    "http://NET/",
    "://a.Example.NET/en/x?q=://b.org/fr/",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://example.net:80/de/",
    "http://example.com?x=/de/",
    "http://x.example.com/de/#a?b",
    "http://example.com/de/\nmore",
    "ftp://İ.org/fr/",
    "http://planet/",
    "http://.net/",
    "http:///de/",
]


def page_table(spark, rows):
    return small_table(spark, list(rows), "page_id BIGINT, url STRING")


def expected_row(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    rule, verdict = max(
        matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
    )
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    result = queries.url_filter(spark, sample_dir)
    urls = stored(sample_dir, "pages", "page_id", "url")
    assert rows_by(result, "page_id") == {
        i: expected_row(url) for i, url in urls.items()
    }
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop|html", plan)


def test_handles_edge_case_urls(spark):
    pages = with_conflicting_columns(
        page_table(spark, enumerate(URLS)), "host", "key", "rule", "block"
    )
    result = filter_urls(pages, build_rule_table(spark, queries.URL_RULES)).drop("url")
    assert rows_by(result, "page_id") == {
        i: expected_row(url) for i, url in enumerate(URLS)
    }


@pytest.mark.usefixtures("tiny_tasks")
def test_blocklist_matching_is_exact_with_saturated_bloom_filter(spark):
    blocklist = spark.range(0, 3000, 2).selectExpr(
        "'http://s.test/' || id || '?b=2&a=1' AS url"
    )
    url_variants = [
        f"HTTPS://me@www.S.test:443/{i}/?a=1&utm_medium=x&b=2#top" for i in range(100)
    ]
    rows = [
        *enumerate(url_variants),
        (0, url_variants[0]),
        (None, url_variants[2]),
        (200, None),
    ]
    rules = build_rule_table(
        spark, [("allow", "s.test:443", "/4/"), (None, "test:443", "/")]
    )
    actual = filter_urls(
        page_table(spark, rows), rules, blocklist, bits_per_key=0.1
    ).collect()
    blocked_ids = [row.page_id for row in actual if row.verdict == "block"]
    assert len(actual) == len(rows)
    assert sorted(blocked_ids, key=str) == sorted(
        [None, 0, 0, 2, *range(6, 100, 2)], key=str
    )


def test_block_takes_precedence_on_tie_and_default_is_allow(spark):
    pages = page_table(spark, [(1, "http://a.test/x")])
    tied_rules = build_rule_table(
        spark, [("allow", "a.test", "/"), ("block", "A.TEST", "/")]
    )
    assert [row.verdict for row in filter_urls(pages, tied_rules).collect()] == [
        "block"
    ]
    assert [
        row.verdict for row in filter_urls(pages, build_rule_table(spark, [])).collect()
    ] == ["allow"]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(200_000).selectExpr("id", "string(id) AS key")
    candidates = apply_bloom_filter(keys, keys.where("id < 20000"), bits_per_key=16)
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 600
