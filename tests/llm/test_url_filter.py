"""URL filtering tests. All URLs and pages are synthetic."""

import numpy as np
import pytest

from pickpace.llm.definitions import URL_RULE_VERDICTS_SQL
from pickpace.llm.queries import URL_RULES, url_verdicts
from pickpace.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    classify_urls,
    propagate,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import sql_rows, table, with_conflicting_columns


def pages(spark, rows):
    return table(spark, rows, "url string, html string")


def test_rules_handle_edge_case_rows_and_conflicting_columns(spark):
    cases = [
        (
            "http://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("x://net/fr/a://b", "net", "/fr/a://b", "net/fr/", BLOCK),
        ("http://É.com?/en/", "É.com", "", None, ALLOW),
        ("http://b.net:80/es/", "b.net:80", "/es/", None, ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, "", "example.com/en/", "://")),
    ]
    html_bodies = [None, "", "<a " * 200_000, *["<a href=/here>"] * 8]
    classified_df = classify_urls(
        with_conflicting_columns(
            pages(spark, zip((case[0] for case in cases), html_bodies))
        ),
        URL_RULES,
    )
    assert_same_rows(
        collect_rows(
            classified_df.filter("untouched = 'mine'"),
            "url",
            "host",
            "path",
            "rule",
            "verdict",
        ),
        cases,
    )
    assert classify_urls(pages(spark, []), []).isEmpty()


def test_extracts_only_external_hosts_from_anchor_tags(spark):
    html = """<A class=x HREF = 'HTTPS://One.test/a'><a href=//two.test><a href="/three.test"><a href="http://own.test">
        <link href="http://style.test"><a data-href="http://data.test"><a\nhref="http://one.test#top">"""
    links_df = extract_host_links(
        spark.createDataFrame([("own.test", html)], "host string, html string")
    )
    assert_same_rows(
        collect_rows(links_df), [("own.test", "one.test"), ("own.test", "two.test")]
    )


def test_distrust_propagates_to_hosts_linking_to_blocked_host_unless_trusted(spark):
    links = {
        "bad": "victim",
        "shill": "bad",
        "far": "shill",
        "good": "press",
        "press": "bad",
        "victim": "",
        "lone": "",
    }
    rows = [
        (f"http://{host}.test/", target and f'<a href="//{target}.test">')
        for host, target in links.items()
    ]
    rules = [
        Rule(ALLOW, "good.test", "/"),
        Rule(ALLOW, "bad.test", "/"),
        Rule(BLOCK, "bad.test", "/"),
    ]
    blocked_df = classify_urls(pages(spark, rows), rules).filter("verdict = 'block'")
    assert_same_rows(
        collect_rows(blocked_df, "host"),
        [("bad.test",), ("shill.test",), ("far.test",)],
    )


def test_scores_solve_pagerank_equations(spark):
    rng, num_hosts = np.random.default_rng(0), 30
    adjacency = rng.random((num_hosts, num_hosts)) < 0.08
    seed_weights = rng.random((num_hosts, 2)) * (rng.random((num_hosts, 2)) < 0.2)
    rows = [(host, *row) for host, row in enumerate(seed_weights.tolist())]
    seeds_df = spark.createDataFrame(rows, ["host", "trust", "distrust"])
    links_df = spark.createDataFrame(
        np.argwhere(adjacency).tolist(), ["source", "target"]
    )
    scores = np.zeros((num_hosts, 2))
    for host, *host_scores in propagate(
        seeds_df.coalesce(1), links_df.coalesce(1), damping=0.5, tolerance=1e-4
    ).collect():
        scores[host] = host_scores
    for column, edges in enumerate((adjacency, adjacency.T)):
        transition_matrix = (edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)).T
        assert scores[:, column] == pytest.approx(
            np.linalg.solve(
                np.eye(num_hosts) - 0.5 * transition_matrix, seed_weights[:, column]
            ),
            abs=3e-4,
        )


def test_query_applies_rules_and_classifies_every_page(spark, sample):
    classified_df = url_verdicts(spark, sample).filter("verdict IN ('allow', 'block')")
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        collect_rows(rule_verdicts_df), sql_rows(sample, URL_RULE_VERDICTS_SQL)
    )
