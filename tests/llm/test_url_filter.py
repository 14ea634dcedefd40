import random
from collections import Counter

import pyarrow as pa

from tests.llm import brute_force, made_up
from tests.support import physical_plan
from wickline.llm.queries import URL_RULES
from wickline.llm.url_filter import classify_urls, create_rule_table
from wickline.session import BROADCAST_BYTES_CONF

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
RULE_SCHEMA = "verdict string, host string, path string"
# All URLs in this file are synthetic.
HOSTS = [
    "net",
    "a.net",
    "anet",
    "EXAMPLE.net",
    "x.example.net",
    "myexample.net",
    "example.com",
    "a.org",
    "É.org",
    "",
]
HOSTS += ["a.net:80", "user@a.net", "a.net.", ".net", "a..org"]
PATHS = ["", "/", "/en", "/en/", "/EN/", "/en/x", "/de/é", "/fr/\n", "?/en/", "#/"]
PATHS += ["/de/?q=http://a.org/fr/", "/" * 5000]


def pages():
    urls = [f"http://{host}{path}" for host in HOSTS for path in PATHS] + [
        None,
        "",
        "a.net/",
        "://",
        "?://a.net/",
    ]
    rows = list(enumerate(urls + ["https://hot.net/"] * 600))
    return (
        rows
        + rows[:30]
        + [(None, "http://a.net/"), (None, None), (1, "http://a.org/fr/")]
    )


def assert_verdicts(spark, rules_df, rules):
    actual = classify_urls(
        made_up.frame(spark, pages(), PAGE_SCHEMA), rules_df
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*page, *brute_force.url_verdict(page[1], rules)) for page in pages()
    )


def test_longest_matching_rule_takes_precedence(spark):
    assert_verdicts(spark, create_rule_table(spark, URL_RULES), URL_RULES)


def test_pages_are_not_shuffled(spark):
    classified_df = classify_urls(
        made_up.frame(spark, pages(), PAGE_SCHEMA), create_rule_table(spark, URL_RULES)
    )
    assert "- Exchange " not in physical_plan(classified_df)


def test_verdicts_are_exact_with_saturated_bloom_filter(spark, settings):
    settings(BROADCAST_BYTES_CONF, "100")
    rng = random.Random(7)
    rules = [
        *URL_RULES,
        ("allow", "a.org", ""),
        ("block", "a.org", ""),
        ("allow", "anet", "/e"),
    ]
    rules += [("block", f"{rng.random()}.net", "/") for _ in range(3000)]
    assert_verdicts(
        spark,
        spark.createDataFrame(
            [*rules, (None, "com", "/"), ("block", None, "")], RULE_SCHEMA
        ),
        rules,
    )


def test_empty_rules_and_empty_pages(spark):
    assert_verdicts(spark, spark.createDataFrame([], RULE_SCHEMA), [])
    assert (
        classify_urls(
            made_up.frame(spark, [], PAGE_SCHEMA), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
