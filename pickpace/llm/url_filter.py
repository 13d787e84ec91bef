"""Classify URLs with allow/block rules, falling back to host scores from the link graph when no rule matches.

Each host's trust and distrust are seeded with the fractions of its pages that the rules allow and block. Trust
propagates along links as personalised PageRank. Distrust propagates in reverse, to hosts that link to distrusted ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
    zeroifnull,
)

from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.session import apply_defaults
from pickpace.sources.workspace import clears_working_tables, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""<[aA](?=\s)[^<>]*?\s(?i:href)\s*+=\s*+["']?(?i:https?:)?//([^/?#"'\s<>]+)"""
)

# Propagation steps between checkpoints to shared storage. The steps in a pass reuse one shuffle of the links.
_STEPS_PER_PASS = 4


class Rule(NamedTuple):
    """An allow or block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages_df: DataFrame,
    rules: Iterable[Rule],
    *,
    url: str = "url",
    html: str = "html",
    damping: float = 0.85,
    margin: float = 0.1,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, its host's ``trust`` and ``distrust``, and its ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its host's distrust exceeds its trust by more than ``margin``, on the scale of :func:`propagate`, so pages with no
    evidence are allowed. The rules compile to a single column expression, which is suitable for hundreds of rules;
    :func:`propagate` accepts any number of seeds.

    A URL that is null or lacks ``://`` gets an empty host and path and is excluded from the graph. Null or empty HTML
    yields no links, and HTML is scanned in full regardless of length. All input rows, including duplicates, are
    preserved with their other columns; existing columns with the same names as the new ones are replaced.
    """
    apply_defaults(pages_df.sparkSession)
    parsed_df = pages_df.withColumns(
        {
            "host": _lower_ascii(_extract_url_part(url, 1)),
            "path": _extract_url_part(url, 2),
        }
    )
    labelled_df = parsed_df.withColumns(_match_rule(rules)).drop("trust", "distrust")
    valid_host_df = labelled_df.filter("host != ''")

    verdict_rates = [
        avg(col("verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    ]
    seeds = (
        valid_host_df.groupBy("host")
        .agg(*verdict_rates)
        .toDF("host", "trust", "distrust")
    )
    scores_df = propagate(
        seeds,
        extract_host_links(valid_host_df, html),
        damping=damping,
        tolerance=tolerance,
    )

    graph_verdict = when(col("distrust") - col("trust") > margin, BLOCK).otherwise(
        ALLOW
    )
    scored_df = labelled_df.join(scores_df, "host", "left").withColumns(
        {name: zeroifnull(name) for name in scores_df.columns[1:]}
    )
    return scored_df.withColumn("verdict", coalesce("verdict", graph_verdict))


def extract_host_links(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Return distinct edges from each page's ``host`` (``source``) to the other hosts it links to (``target``)."""
    linked_hosts = array_distinct(regexp_extract_all(html, lit(_HREF_HOST_PATTERN)))
    links = pages_df.select("host", explode_outer(linked_hosts)).toDF(
        "source", "target"
    )
    return (
        links.withColumn("target", _lower_ascii(col("target")))
        .filter("source != target")
        .distinct()
    )


@clears_working_tables
def propagate(
    seeds: DataFrame,
    links: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Propagate each seed ``host``'s ``trust`` and ``distrust`` over distinct (``source``, ``target``) links.

    A host's score is its own seed weight plus ``damping`` times the sum of its neighbours' degree-normalised scores.
    This is personalised PageRank scaled by a constant, so that an isolated seed keeps its weight regardless of graph
    size. Only the previous step's deltas are propagated, until no host's delta exceeds ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance above 0"
        )
    bidirectional_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, receiver)"
    edges_df = materialize(links, "links").selectExpr(bidirectional_expr)
    edge_weights_df = edges_df.groupBy("kind", "host").agg(
        (damping / count("*")).alias("share")
    )
    edges_df = materialize(
        edges_df.join(prepare_for_skew_join(edge_weights_df, "host"), ["kind", "host"]),
        "flows",
    )

    seed_weights_df = seeds.unpivot(
        "host", ["trust", "distrust"], "kind", "score"
    ).filter("score > 0")
    pass_dfs = [materialize(seed_weights_df.withColumn("gain", col("score")), "scores")]
    while not pass_dfs[-1].filter(col("gain") > tolerance).isEmpty():
        deltas_df = pass_dfs[-1].filter("gain > 0")
        step_dfs = []
        for _ in range(_STEPS_PER_PASS):
            grouped_messages = edges_df.join(
                prepare_for_skew_join(deltas_df, "host"), ["kind", "host"]
            ).groupBy("kind", "receiver")
            deltas_df = grouped_messages.agg(expr("sum(gain * share)")).toDF(
                "kind", "host", "gain"
            )
            step_dfs.append(deltas_df.withColumnRenamed("gain", "score"))
        pass_totals_df = (
            union_all([*step_dfs, deltas_df])
            .groupBy("kind", "host")
            .sum("score", "gain")
        )
        pass_dfs.append(
            materialize(pass_totals_df.toDF("kind", "host", "score", "gain"), "scores")
        )
    total_exprs = (
        expr(f"sum(if(kind = '{kind}', score, 0)) AS {kind}")
        for kind in ("trust", "distrust")
    )
    return union_all(pass_dfs).groupBy("host").agg(*total_exprs)


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return coalesce(
        regexp_extract(url_col, _HOST_AND_PATH_PATTERN, group_index), lit("")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _match_rule(rules: Iterable[Rule]) -> dict[str, Column]:
    """Build ``rule`` and ``verdict`` columns from the best match on ``host`` and ``path``, or null if none matches."""
    rule_name = verdict = when(lit(False), "")
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must allow or block: {rule}")
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_matches = host_matches & col("path").startswith(rule.path)
        rule_name = rule_name.when(rule_matches, rule.host + rule.path)
        verdict = verdict.when(rule_matches, rule.verdict)
    return {"rule": rule_name, "verdict": verdict}
