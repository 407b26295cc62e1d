import random
import re
from collections import Counter

from swapmeet.llm.url_rules import apply_url_rules
from tests.compare import to_multiset
from tests.llm.corpus import lower_ascii, table

PAGE = "page_id long, url string"
RULE = "host string, path string, verdict string"


def get_expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in (
            (lower_ascii(h), p or "", v) for h, p, v in rules if v in ("allow", "block")
        )
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_sweep_matches_brute_force_across_partitions(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "A", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("xX/\U0010ffff", k=rng.randint(0, max_path_chars))
        )

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [
        rules[0],
        (None, "/XX", "block"),
        ("ab", None, "block"),
        ("a", "/", None),
        ("a", "/x", "maybe"),
    ]
    urls = [
        "http://"
        + "".join(generate_host_and_path(4, 5))
        + rng.choice(["", "?/x", "#/x"])
        for _ in range(2000)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://ab",
        "x://ab?y://a/",
        "x://a:80/x",
        "x://a./x",
        "x://a/" + "x" * 200_000,
    ] * 2
    result_df = apply_url_rules(
        table(session, enumerate(urls), PAGE), table(session, rules, RULE)
    )
    expected = Counter(
        (page_id, *get_expected_verdict(url, rules)) for page_id, url in enumerate(urls)
    )
    assert (
        to_multiset(result_df.select("page_id", "host", "path", "rule", "verdict"))
        == expected
    )


def test_handles_empty_rules_conflicting_columns_and_empty_input(spark):
    pages_df = table(
        spark,
        [(None, "x://B/c", 1, 2, 3)],
        PAGE + ", host int, verdict int, address int",
    )
    (page,) = apply_url_rules(
        pages_df, table(spark, [], RULE), default="block"
    ).collect()
    assert (page.host, page.path, page.rule, page.verdict, page.address) == (
        "b",
        "/c",
        None,
        "block",
        3,
    )
    assert (
        apply_url_rules(
            table(spark, [], PAGE), table(spark, [("a", "/", "block")], RULE)
        ).collect()
        == []
    )
