from itertools import product

import pytest

from riskframe.llm import jobs, jobs_sql
from riskframe.llm.__main__ import main
from riskframe.llm.url_rules import RULE_SCHEMA, apply_url_rules
from riskframe.operators import joins
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_table, collect_sorted_rows, run_sql

PAGES_SCHEMA = "page_id long, url string"


def test_verdicts_written_by_cli_match_reference_sql(corpus_dir, outputs):
    main(["url_verdicts", "--data", corpus_dir, "--out", outputs.root])
    assert_same_table(
        outputs.read("url_verdicts"), run_sql(jobs_sql.URL_VERDICTS, corpus_dir)
    )


def test_verdicts_match_brute_force_with_prefix_collisions_and_no_broadcast(
    table, monkeypatch, no_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ba", "c"], repeat=depth)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy", "/x/y/z", "/é/"]
    host_paths = list(product(hosts, paths))
    rules = [
        (host, path, ("allow", "block")[i % 2])
        for i, (host, path) in enumerate(host_paths[3::7])
    ]

    def find_longest_match(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
            default=None,
        )
        return (
            (longest_rule[0] + longest_rule[1], longest_rule[2])
            if longest_rule
            else (None, "allow")
        )

    pages = table(
        PAGES_SCHEMA,
        [
            (i, f"https://{host}{path}?q=/x/y")
            for i, (host, path) in enumerate(host_paths)
        ],
    )
    verdicts_df = apply_url_rules(
        pages, table(RULE_SCHEMA, rules), prefix_bytes=1
    ).select("page_id", "rule", "verdict")
    assert collect_sorted_rows(verdicts_df) == [
        (i, *find_longest_match(*host_path)) for i, host_path in enumerate(host_paths)
    ]


def test_handles_ties_nulls_duplicates_and_long_urls(table):
    rules = [
        ("Site.test", None, "allow"),
        ("site.test", "", "block"),
        ("test", "/ok/long/", "allow"),
    ]
    long_url = "x://" + "a." * 5000 + "site.test/ok/long/" + "p" * 100_000
    rows = [
        (None, None),
        (1, "x://site.test"),
        (1, "x://site.test"),
        (2, long_url),
        (3, ""),
    ]
    pages = with_clashing_columns(
        table(PAGES_SCHEMA, rows).selectExpr("*", "0 AS verdict")
    )
    verdicts_df = apply_url_rules(
        pages, table(RULE_SCHEMA, [*rules, (None, "/", "allow")]), default="block"
    )
    assert collect_sorted_rows(
        verdicts_df.select("page_id", "rule", "verdict", "place")
    ) == [
        (None, None, "block", "place"),
        *[(1, "site.test", "block", "place")] * 2,
        (2, "test/ok/long/", "allow", "place"),
        (3, None, "block", "place"),
    ]


def test_handles_empty_pages_or_rules(table):
    assert apply_url_rules(
        table(PAGES_SCHEMA, []), table(RULE_SCHEMA, jobs.URL_RULES)
    ).isEmpty()
    assert apply_url_rules(
        table(PAGES_SCHEMA, [(1, "x://org/")]), table(RULE_SCHEMA, [])
    ).first()[-2:] == (None, "allow")


def test_rejects_malformed_rule(table):
    with pytest.raises(ValueError, match="A rule needs"):
        apply_url_rules(
            table(PAGES_SCHEMA, []), table(RULE_SCHEMA, [("org", "no-slash", "block")])
        )
