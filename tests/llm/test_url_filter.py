"""Tests for URL rules and host reputation (checked with a linear solver). Hosts are synthetic."""

import random

import numpy as np

from tests.helpers import to_sorted_tuples, get_physical_plan, records
from tests.llm.helpers import collect_by_id, with_clashing_columns
from textscreen.llm import queries, url_filter
from textscreen.llm.link_graph import host_reputation
from textscreen.llm.tables import SCHEMAS
from textscreen.llm.url_filter import ALLOW, BLOCK, Rule
from textscreen.operators.frames import create_literal_df

EDGES_SCHEMA = "source STRING, target STRING"
SEEDS_SCHEMA = "host STRING, trust DOUBLE, distrust DOUBLE"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (None, "", "", None, None),
        ("a.net/", "", "", None, None),
        ("http://A.Net", "a.net", "", None, None),
        ("http://net/?q=://x", "net", "/", "net/", BLOCK),
        (
            "http://\xc9.example.net/en/\n#",
            "\xc9.example.net",
            "/en/\n",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, None),
        ("://a.org:80/fr/", "a.org:80", "/fr/", None, None),
        ("http://a.org?/fr/", "a.org", "", None, None),
        ("x://tie/" + "a" * 10**6, "tie", "/" + "a" * 10**6, "tie/", BLOCK),
    ]
    urls_df = create_literal_df(spark, [row[:1] for row in expected], "url STRING")
    rules = [Rule(BLOCK, "tie"), Rule(ALLOW, "tie"), *queries.URL_RULES]
    assert to_sorted_tuples(url_filter.apply_rules(urls_df, rules)) == to_sorted_tuples(
        expected
    )


def test_extracts_link_and_domain_edges(spark):
    html = """<a HREF = 'HTTP://B.test/x'> <a href=//c.test> <a href="/own"> <a href="mailto:x">"""
    urls = [
        "http://w.a.test/",
        "http://shop.co.uk",
        "http://10.0.0.1",
        "x://" + "a." * 10**5,
        None,
    ]
    rows = [(1, urls[0], html), *((2, url, None) for url in urls)]
    pages_df = create_literal_df(spark, rows, SCHEMAS["pages"])
    link_edges_df = url_filter.link_edges(pages_df)
    assert to_sorted_tuples(link_edges_df) == [
        ("w.a.test", "b.test"),
        ("w.a.test", "c.test"),
    ]
    domain_edges_df = url_filter.domain_edges(pages_df, shared_domains=["co.uk"])
    assert to_sorted_tuples(domain_edges_df) == [
        ("a.test", "w.a.test"),
        ("w.a.test", "a.test"),
    ]


def test_reputation_matches_exact_pagerank_on_graph_with_hub(spark):
    rng = random.Random(7)
    num_hosts = 700
    damping = 0.5
    links = {(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(900)}
    links |= {(host, 0) for host in range(num_hosts)}
    link_matrix = np.zeros((num_hosts, num_hosts))
    seeds = np.zeros((2, num_hosts))
    link_matrix[tuple(zip(*links))] = 1
    np.fill_diagonal(link_matrix, 0)
    seeds[0, 1:40], seeds[1, [0, 50]] = 1, (2, 0.5)
    edges = [(str(source), str(target)) for source, target in links] * 2
    edges += [(None, "1"), ("1", None)]
    seed_rows = [(str(host), *map(float, seeds[:, host])) for host in range(60)]
    seed_rows += [(None, 1.0, 1.0), ("1", 0.5, None), ("2", -1.0, -1.0)]
    graph_dfs = create_literal_df(spark, edges, EDGES_SCHEMA), create_literal_df(
        spark, seed_rows, SEEDS_SCHEMA
    )
    actual = np.zeros((2, num_hosts))
    for host, *scores in host_reputation(*graph_dfs, damping, tolerance=1e-3).collect():
        actual[:, int(host)] = scores
    for adjacency, seed_weights, scores in zip(
        (link_matrix, link_matrix.T), seeds, actual
    ):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, seed_weights
        )
        assert np.abs(scores - expected).sum() <= 1e-3 * expected.sum()


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    links = {
        "farm": "bad",
        "feeder": "farm",
        "bad": "victim",
        "good": "news",
        "news": "worse",
    }
    rows = [
        (f"http://{host}/", f'<a href="//{target}">') for host, target in links.items()
    ]
    rows += [
        ("http://victim/", ""),
        ("http://farm/about", None),
        (None, None),
        (None, None),
    ]
    pages_df = with_clashing_columns(
        create_literal_df(spark, rows, "url STRING, html STRING")
    )
    seed_rows = [("bad", 0.0, 1.0), ("worse", 0.0, 1.0), ("good", 1.0, 0.0)]
    seeds_df = create_literal_df(spark, seed_rows, SEEDS_SCHEMA)
    rules = [Rule(ALLOW, "farm", "/about")]
    verdicts_df = url_filter.filter_urls(
        pages_df, rules, url_filter.link_edges(pages_df), seeds_df
    )
    verdicts = [(row.url, row.verdict) for row in verdicts_df.collect()]
    blocked = {"http://bad/", "http://farm/", "http://feeder/"}
    assert to_sorted_tuples(verdicts) == to_sorted_tuples(
        (url, BLOCK if url in blocked else ALLOW) for url, _ in rows
    )
    assert "Python" not in get_physical_plan(verdicts_df)


def test_empty_input_returns_no_rows(spark):
    pages_df = create_literal_df(spark, [], SCHEMAS["pages"])
    graph_dfs = url_filter.link_edges(pages_df), url_filter.rule_seeds(pages_df, [])
    assert url_filter.filter_urls(pages_df, [], *graph_dfs).isEmpty()


def test_sample_verdicts_use_matching_rule_or_fall_back_to_reputation(
    spark, sample_dir
):
    rows_by_id = collect_by_id(queries.url_verdicts(spark, sample_dir), "page_id")
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for page in records(sample_dir, "pages"):
        row = rows_by_id.pop(page["page_id"])
        assert f"://{row.host}{row.path}".lower() in page["url"].lower()
        reputation_verdict = BLOCK if row.distrust - row.trust > 0.5 else ALLOW
        assert row.verdict == verdict_by_rule.get(row.rule, reputation_verdict)
    assert not rows_by_id
