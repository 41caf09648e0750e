"""Tests for URL rules and link-graph propagation. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from wardlens.llm.link_graph import personalised_pagerank
from wardlens.llm.results_sql import RULED_PAGES
from wardlens.llm.tables import PAGES
from wardlens.llm.url_filter import (
    RULES,
    Rule,
    drop_blocked_pages,
    extract_host_links,
    classify_urls,
    url_verdicts,
)


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES.schema).coalesce(2)


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/">x</a>' for host in hosts)


def test_rules_match_sql(spark, landed):
    verdicts_df = url_verdicts(spark, landed)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert_same_rows(rule_verdicts_df, fetch_sql_rows(RULED_PAGES, landed))
    unmatched_rows = verdicts_df.filter("rule IS NULL").collect()
    assert {row["verdict"] for row in unmatched_rows} == {"allow", "block"}
    assert "Python" not in get_executed_plan(verdicts_df)


def test_classifies_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?y=/z#w": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?u=http://b.org/fr/": ("example.net", "", None, "allow"),
        "http://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
        "://internet/": ("internet", "/", None, "allow"),
        "http://best-casino.test/": ("best-casino.test", "/", None, "block"),
        "http://alphabets.test/": ("alphabets.test", "/", None, "allow"),
    }
    rows = [(None, url, None) for url in expected] * 2
    classified_df = classify_urls(
        with_conflicting_columns(create_pages_df(spark, rows), "rule", "verdict"), RULES
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [*expected.values()] * 2,
    )


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/xy")]
    classified_df = classify_urls(
        create_pages_df(spark, [(1, "http://a.test/xyz", "")]), rules
    )
    assert classified_df.select("rule", "verdict").collect() == [("test/xy", "block")]


def test_allowed_pages_keep_all_their_columns(spark):
    rows = [
        (1, "http://example.net/en/", "kept"),
        (2, "http://example.net/de/", "dropped"),
    ]
    pages_df = with_conflicting_columns(create_pages_df(spark, rows), "verdict")
    assert (
        drop_blocked_pages(pages_df, RULES).collect()
        == pages_df.filter("page_id = 1").collect()
    )


def test_empty_input(spark):
    assert classify_urls(create_pages_df(spark, []), RULES).collect() == []


def test_extracts_only_absolute_external_anchors_without_nofollow(spark):
    html = (
        "<A class=x HREF='HTTP://B.test/p'>b</A> <a href=//c.test>c</a> <a href=\"/d.test\">d</a>"
        '<a rel="nofollow" href="http://e.test">e</a> <link href="http://f.test">'
        '<a data-href="http://g.test">g</a>'
        + make_html_links("a.test", "b.test")
        + "<a " * 100_000
    )
    links_df = extract_host_links(
        create_pages_df(
            spark, [(1, "http://a.test/", html), (2, None, make_html_links("z.test"))]
        )
    )
    assert_same_rows(links_df, [("a.test", "b.test"), ("a.test", "c.test")])


def test_trust_propagates_forward_and_distrust_backward(spark, either_size):
    link_graph = {
        "good.test": ["friend.test"],
        "friend.test": ["good.test", "relay.test"],
        "farm.test": ["bad.test"],
        "second-farm.test": ["bad.test"],
        "feeder.test": ["second-farm.test"],
        "relay.test": ["farm.test"],
        "bad.test": ["victim.test"],
        "victim.test": [],
        **{f"quiet{i}.test": [] for i in range(10)},
    }
    link_graph["friend.test"] += [f"quiet{i}.test" for i in range(5)]
    rows = [
        (n, f"http://{host}/", make_html_links(*links))
        for n, (host, links) in enumerate(link_graph.items())
    ]
    seed_rows = [
        ("Good.test", "allow"),
        ("bad.test", "block"),
        ("bad.test", "allow"),
        (None, "block"),
    ]
    seeds_df = spark.createDataFrame(seed_rows, "host string, verdict string")
    rows_by_host = {
        row["host"]: row
        for row in classify_urls(create_pages_df(spark, rows), seeds=seeds_df).collect()
    }

    blocked_hosts = {
        host for host, row in rows_by_host.items() if row["verdict"] == "block"
    }
    assert blocked_hosts == {
        "bad.test",
        "farm.test",
        "second-farm.test",
        "feeder.test",
        "relay.test",
    }
    assert (
        rows_by_host["friend.test"]["trust"]
        > rows_by_host["friend.test"]["distrust"]
        > 1
    )
    assert rows_by_host["victim.test"]["distrust"] == 0


def test_pagerank_matches_exact_solution_with_hubs_and_dangling_nodes(spark):
    rng = random.Random(1)
    num_nodes = 40
    seeds = [0, 7, 39]
    damping = 0.5
    edges = {(rng.randrange(30), rng.randrange(num_nodes)) for _ in range(90)}
    edges |= {(0, target) for target in range(num_nodes)}
    restart = np.isin(np.arange(num_nodes), seeds) / len(seeds)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        adjacency[target, source] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = restart[:, None]
    exact = np.linalg.solve(
        np.eye(num_nodes) - damping * adjacency / adjacency.sum(axis=0), restart
    )

    ranks_df = personalised_pagerank(
        spark.createDataFrame(sorted(edges), "source int, target int").coalesce(2),
        spark.createDataFrame([(seed,) for seed in seeds * 2], "node int").coalesce(1),
        damping,
        tolerance=1e-5,
        links_per_share=6,
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(enumerate(exact * (1 - damping))), abs=1e-5
    )


def test_pagerank_iterations_do_not_shuffle_edges(spark, as_if_huge, plans_run_by):
    ring_edges_df = spark.range(50).selectExpr(
        "id AS source", "(id + 1) % 50 AS target"
    )
    seeds_df = spark.range(1).toDF("node")
    last_plan, *_ = plans_run_by(
        lambda: personalised_pagerank(ring_edges_df, seeds_df, max_iterations=2)
    )
    plan_between_join_and_scan = re.search(
        r"ShuffledHashJoin(.*?)InMemoryTableScan", last_plan, re.DOTALL
    )[1]
    assert "Exchange" not in plan_between_join_and_scan
