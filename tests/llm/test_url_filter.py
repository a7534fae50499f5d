"""Test URL filtering against a pure-Python reference. All URLs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from claimsift.llm import bloom, url_filter
from tests.llm.corpora import make_dataframe, with_clashing_columns
from tests.support import assert_same_rows, records

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("org", "", "allow"),
    ("org", "", "block"),
]


def run_url_filter(spark, pages, rules=RULES, listed=(), **bloom_options):
    return url_filter.apply_url_rules(
        with_clashing_columns(
            make_dataframe(spark, "page_id long, url string", pages), "host", "hits"
        ),
        make_dataframe(spark, "host string, path string, verdict string", rules),
        make_dataframe(spark, "url string", zip(listed)),
        **bloom_options,
    )


def reference_verdict(page_id, url, listed):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if url in listed else "allow", None)
    )
    result = {
        "host": host,
        "path": path,
        "rule": rule,
        "verdict": verdict,
        "listed": url in listed,
    }
    return {"page_id": page_id, **result}


@pytest.mark.parametrize(
    "filter_size", [{}, {"max_bytes": 1}], ids=["roomy", "saturated"]
)
def test_verdicts_are_exact_despite_bloom_false_positives(
    spark, as_if_large, filter_size
):
    hosts = ["com", "example.com", "A.Example.COM", "www.example.com", "xexample.com"]
    hosts += ["a.net", "É.org", "a.com:80"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/es/a?x=/en/",
        "?q=://b.com/",
        "#/es/",
        "/en/\n",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, "", "example.com/en/", "://", "a://b://c.com/"]
    urls += ["http://" + "a." * 50_000 + "com/"]
    urls += [f"http://site{n}.test/page" for n in range(2000)]
    blocklist = {*urls[-2000::2], "https://com/en/\n"}
    pages = [*enumerate(urls), *[(None, urls[-2])] * 1000]
    expected = [reference_verdict(*page, blocklist) for page in pages]
    invalid_rules = [(None, "/", "block"), ("test", "/", None), ("test", "/", "maybe")]
    result_df = run_url_filter(
        spark,
        pages,
        RULES * 2 + invalid_rules,
        [*blocklist, *blocklist, None, ""],
        **filter_size,
    )
    assert_same_rows(result_df, expected)


def test_blocklist_matches_normalized_urls(spark):
    verdicts = {
        "HTTP://WWW.Spam.test:80/a//b/?y=2&x=1#top": "block",
        "https://someone@spam.test./a/b?utm_source=feed&x=1&y=2&": "block",
        "https://spam.test/a/b?x=1": "allow",
        "https://spam.test/A/b?x=1&y=2": "allow",
        "https://spam.test:8080/a/b?x=1&y=2": "allow",
    }
    result_df = run_url_filter(
        spark, enumerate(verdicts), [], ["https://spam.test/a/b?x=1&y=2"]
    )
    assert [row["verdict"] for row in records(result_df.orderBy("page_id"))] == [
        *verdicts.values()
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select("id", col("id").cast("string").alias("key"))
    might_contain = bloom.build_bloom_filter(
        keys_df.filter("id < 10000")
    ).might_contain(array("key"))[0]
    counts = dict(
        keys_df.filter(might_contain).groupBy(col("id") < 10_000).count().collect()
    )
    assert counts[True] == 10_000 and 0 < counts[False] < 150


def test_handles_empty_inputs(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert records(run_url_filter(spark, [(1, None)], []))[0]["verdict"] == "allow"
