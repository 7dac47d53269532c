"""Tests for the Bloom filter cascade and URL rules against exact sets and a Python reference."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, concat, lit

from caselake.llm import jobs
from caselake.llm.bloom_cascade import build_cascade
from caselake.llm.urls import apply_url_rules
from tests.builders import count_rows, make_df
from tests.cross_check import assert_matches_sql, load_reference_sql
from tests.llm.samples import add_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_url_verdict(url, rules, blocklist=()):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    fallback = 0, "block" if host + path in blocklist else "allow", None
    _, verdict, rule = max(matching_rules, default=fallback)
    return host, path, rule, verdict


def test_cascade_is_exact_and_compact(spark):
    universe = spark.range(200_000).select(concat(lit("key"), "id").alias("key"))
    is_listed = col("key").endswith("7")
    cascade = build_cascade(universe.filter(is_listed), universe)
    assert universe.filter(cascade.listed(array("key"))[0] != is_listed).isEmpty()
    assert len(cascade.levels) >= 3
    assert 64 * sum(map(len, cascade.levels)) < 12 * 20_000
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        build_cascade(universe, universe, max_bytes=1000)


@pytest.mark.parametrize("max_bytes", [2**20, 8])
def test_edge_case_urls_and_rules_match_reference_with_cascade_or_join(
    spark, caplog, max_bytes
):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "x://a.org?b=/es/",
    ]
    urls += [
        "HTTP://M.Example.ORG/es/x#y",
        "http://notexample.org/es/",
        "http://example.org/ES/",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://É.com/de/\n",
        "a?u=http://b.com/fr/://c/",
    ]
    urls += [
        "http://a.net/b/c",
        "http://x.io",
        "https://spam.net/x?q",
        "http://spam.net/xy",
    ] * 2
    urls.append("http://" + "a." * 20_000 + "example.org/en/1" + "/b" * 20_000)
    rules = [
        *jobs.URL_RULES,
        ("a.net", "/", "allow"),
        ("net", "/b/", "block"),
        ("io", "", "block"),
    ]
    dirty_rules = [
        *rules[:-1] * 2,
        ("IO", None, "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    result = apply_url_rules(
        add_conflicting_columns(make_df(spark, "url string", [(url,) for url in urls])),
        make_df(spark, RULES_SCHEMA, dirty_rules),
        make_df(
            spark, "url string", [("http://SPAM.net/x",), ("http://org/",), (None,)]
        ),
        max_bytes,
    )
    assert ("joined instead" in caplog.text) == (max_bytes == 8)
    expected = Counter(
        (url, *brute_force_url_verdict(url, rules, ["spam.net/x"])) for url in urls
    )
    assert count_rows(result, "url", "host", "path", "rule", "verdict") == expected


def test_handles_empty_rules_and_empty_pages(spark):
    empty_rules = make_df(spark, RULES_SCHEMA, [])
    pages = make_df(spark, "url string", [("http://a.org/",)])
    assert count_rows(apply_url_rules(pages, empty_rules), "rule", "verdict") == {
        (None, "allow"): 1
    }
    assert (
        apply_url_rules(
            pages.limit(0), make_df(spark, RULES_SCHEMA, jobs.URL_RULES)
        ).collect()
        == []
    )


def test_url_that_opted_out_once_is_blocked_in_every_crawl(spark, tmp_path):
    opt_out_tag = '<meta content="noai, nofollow" name="robots">'
    rows = [
        (1, "http://a.net/x", opt_out_tag),
        (2, "https://a.net/x?y", None),
        (3, "ftp://a.net/", ""),
    ]
    pages = make_df(spark, "page_id long, url string, html string", rows)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    result = jobs.url_verdicts(spark, str(tmp_path))
    assert set(count_rows(result, "page_id", "verdict")) == {
        (1, "block"),
        (2, "block"),
        (3, "allow"),
    }
    assert_matches_sql(result, tmp_path, load_reference_sql(jobs.url_verdicts))


def test_job_classifies_sample_pages_without_shuffle(spark, sample_dir, capsys):
    pages = jobs.read(spark, sample_dir, "pages").select("page_id", "url").collect()
    result = jobs.url_verdicts(spark, sample_dir)
    assert count_rows(result) == {
        (page_id, *brute_force_url_verdict(url, jobs.URL_RULES)): 1
        for page_id, url in pages
    }
    assert_matches_sql(result, sample_dir, load_reference_sql(jobs.url_verdicts))
    result.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)
