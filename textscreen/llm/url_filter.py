"""Allow or block pages using URL rules, falling back to host reputation.

All logic in this module is implemented as Spark SQL expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from textscreen.llm.link_graph import host_reputation
from textscreen.operators.skew import SaltedRows

ALLOW, BLOCK = "allow", "block"
# Half the initial distrust score of a blocked seed.
MAX_NET_DISTRUST = 0.5
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum hostname length allowed by DNS.
MAX_HOST_LENGTH = 253


class Rule(NamedTuple):
    """A verdict for a lowercase host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return _lower(coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the URL's ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict``.

    Host and path are empty if ``url`` is null or has no ``://``. Rule and verdict are null if no
    rule matches, and block rules win ties on length. Rules are inlined into the query plan, so
    pass long host lists as seeds instead.
    """
    host = col("host")
    best_match = lit(None).cast("ARRAY<STRING>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict)
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = lit([rule.host + rule.path, rule.verdict])
        best_match = when(
            host_matches & col("path").startswith(rule.path), result
        ).otherwise(best_match)
    parsed_df = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def rule_seeds(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute per-host ``trust`` and ``distrust`` as the fractions of pages allowed and blocked."""
    return (
        apply_rules(pages.select("url"), rules)
        .groupBy("host")
        .agg(
            (count_if(col("verdict") == ALLOW) / count("*")).alias("trust"),
            (count_if(col("verdict") == BLOCK) / count("*")).alias("distrust"),
        )
    )


def link_edges(pages: DataFrame) -> DataFrame:
    """Build an edge from the host of each page's ``url`` to every host linked in its ``html``."""
    linked_hosts = array_distinct(
        regexp_extract_all("html", lit(LINKED_HOST_PATTERN), 1)
    )
    return (
        pages.select(
            url_host("url").alias("source"), explode_outer(linked_hosts).alias("target")
        )
        .where((col("source") != "") & col("target").isNotNull())
        .withColumn("target", _lower(col("target")))
    )


def domain_edges(pages: DataFrame, shared_domains: Sequence[str] = ()) -> DataFrame:
    """Build bidirectional edges between each host and its parent domain, up to two-label domains.

    Subdomains usually share an owner, so a new one inherits the reputation of its siblings. List
    exceptions, such as ``co.uk``, in ``shared_domains``.
    """
    hosts = pages.select(url_host("url").alias("host")).distinct()
    is_dns_name = (length("host") <= MAX_HOST_LENGTH) & col("host").rlike(
        r"\.[^.\d][^.]*$"
    )
    labels = split("host", r"\.")

    def build_parent_edge(_: Column, index: Column) -> Column:
        child, parent = (
            array_join(F.slice(labels, index + start, MAX_HOST_LENGTH), ".")
            for start in (1, 2)
        )
        return struct(child.alias("source"), parent.alias("target"))

    parent_edges = (
        hosts.where(is_dns_name)
        .select(inline(transform(labels, build_parent_edge)))
        .where(col("target").contains(".") & ~col("target").isin(*shared_domains))
    )
    return parent_edges.union(parent_edges.select("target", "source"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    edges: DataFrame,
    seeds: DataFrame,
    max_net_distrust: float = MAX_NET_DISTRUST,
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and the host's ``trust`` and ``distrust``.

    If no rule matches, the ``verdict`` is block when distrust exceeds trust by more than
    ``max_net_distrust``. Otherwise it is allow, including at the threshold, for hosts unreachable
    from any seed and for URLs without a host. Duplicate rows are preserved and each gets a verdict.
    See :func:`host_reputation` for ``edges`` and ``seeds``.
    """
    evaluated_df = apply_rules(pages, rules).drop("trust", "distrust")
    salted_pages = SaltedRows(evaluated_df, "host", F.hash("url", spark_partition_id()))
    scored_df = salted_pages.join(host_reputation(edges, seeds), "left")
    # Summation order is nondeterministic; round so floating-point noise does not flip a verdict.
    scored_df = scored_df.withColumns(
        {name: F.round(zeroifnull(name), 9) for name in ("trust", "distrust")}
    )
    is_distrusted = col("distrust") - col("trust") > max_net_distrust
    return scored_df.withColumn(
        "verdict", coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    )


def _lower(host: Column) -> Column:
    return translate(host, UPPER_CASE, UPPER_CASE.lower())
