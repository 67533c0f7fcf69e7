import random
import re

from pyspark.sql.functions import array, lit, struct

from rowferry.llm.bloom_cascade import (
    MAX_BYTES_PER_KEY,
    check_membership,
    build_cascade,
)
from rowferry.llm.queries import URL_RULES
from rowferry.llm.url_filter import ALLOW, BLOCK, classify_urls, create_url_rules
from tests.llm.corpus import ascii_lower, with_clashing_columns
from tests.support import to_multiset, get_executed_plan, create_df


def brute_force_url_filter(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(ALLOW, None))
    return url, host, path, rule, verdict


def check(spark, urls, rules, **options):
    pages_df = with_clashing_columns(create_df(spark, "url string", list(zip(urls))))
    classified_df = classify_urls(
        pages_df.withColumn("host", lit(0)), create_url_rules(spark, rules), **options
    )
    actual_df = classified_df.select("url", "host", "path", "rule", "verdict")
    assert to_multiset(actual_df) == to_multiset(
        [brute_force_url_filter(url, rules) for url in urls]
    )
    return classified_df


def test_classifies_edge_case_urls_without_join(spark):
    # Synthetic URLs.
    urls = [
        None,
        "",
        "example.net/en/",
        "http://example.net",
        "http://example.net?x=/en/",
        "://",
    ]
    urls += [
        "HTTP://WWW.Example.NET/en/1#x",
        "http://notexample.net/en/",
        "http://example.net/EN/",
    ]
    urls += [
        "http://É.example.com/de/",
        "http://example.com:80/de/",
        "a://org/fr/?u=b://net/",
    ]
    urls += ["http://example.com/de/"] * 2 + [
        "http://" + "a." * 50_000 + "net/" + "p/" * 50_000
    ]
    assert "Join" not in get_executed_plan(check(spark, urls, URL_RULES))


def test_handles_empty_pages_or_rules(spark):
    check(spark, [], URL_RULES)
    check(spark, ["http://example.net/"], [])


def test_handles_rules_with_null_fields(spark):
    rules_df = create_url_rules(
        spark, [(BLOCK, None, "/"), (None, "net", "/"), (ALLOW, "ORG", None)]
    )
    pages_df = create_df(
        spark,
        "url string",
        [("http://example.net/",), ("http://example.org",), (None,)],
    )
    classified_df = classify_urls(pages_df, rules_df, default=BLOCK).select(
        "rule", "verdict"
    )
    assert to_multiset(classified_df) == to_multiset(
        [(None, BLOCK), ("org", ALLOW), (None, BLOCK)]
    )


def test_handles_sharded_rule_list_with_skewed_host(spark):
    rng = random.Random(3)

    def generate_host_and_path(num_labels, path_length):
        host = ".".join(rng.choices("abcdefgh", k=num_labels))
        return host, "/" + "".join(rng.choices("xy/", k=path_length))

    rule_sizes = [(rng.randint(2, 4), rng.randint(0, 3)) for _ in range(600)]
    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(*size))
        for size in rule_sizes
    ]
    urls = ["http://" + "".join(generate_host_and_path(4, 4)) for _ in range(1000)] + [
        "http://a.b.c/x"
    ] * 500
    check(spark, urls, rules, max_cascade_bytes=300 * MAX_BYTES_PER_KEY)


def test_bloom_cascade_eliminates_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr(
        "id", "xxhash64(id) AS high", "xxhash64(id, 1) AS low"
    )
    members_df = keys_df.filter("id % 10 = 0")
    levels = build_cascade(members_df.drop("id"), keys_df.drop("id"), 200_000)
    membership = check_membership(spark, levels, array(struct("high", "low")))
    result_df = keys_df.withColumn("said", membership[0])

    assert len(levels) >= 3
    assert sum(bitset.nbytes for *_, bitset in levels) < 2 * 20_000
    assert result_df.filter("said != (id % 10 = 0)").count() == 0
