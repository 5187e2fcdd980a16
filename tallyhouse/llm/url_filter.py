"""Allow or block URLs using explicit rules and path templates learned from labels.

Each host's paths form a tree with one level per segment. Numbers and long hexadecimal ids are first replaced with
wildcards. A branch keeps its literal segment only if its labels differ significantly from its siblings'; all others
are merged into ``*`` along with their subtrees. A template's purity is its fraction of good labels, smoothed towards
its parent's purity. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import broadcast_if_small
from tallyhouse.llm.urls import url_host, url_path
from tallyhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_COUNT_COLUMNS = ("labelled", "good")


@dataclass(frozen=True)
class Rule:
    """A verdict for a ``prefix`` such as ``example.org/es/``: that host, its subdomains, and paths that start so."""

    verdict: str
    prefix: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def fits(self, host: Column, path: Column) -> Column:
        rule_host, slash, rule_path = self.prefix.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            slash + rule_path
        )


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for building and scoring path templates.

    Attributes:
        min_purity: Templates with a lower purity are blocked.
        smoothing: Weight of the parent's purity, as a pseudo-count of labels.
        min_labels: Minimum number of labels for a branch to keep its literal segment.
        min_z_score: Minimum difference from its siblings, in standard errors, that the branch must also have.
        levels: Depth to which all paths are expanded. Deeper nodes are expanded only if labels could still split them.
    """

    min_purity: float = 0.5
    smoothing: float = 5
    min_labels: int = 5
    min_z_score: float = 3
    levels: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, and ``good`` from 0 to 1 or null if unlabelled).

    The longest matching rule applies, and block rules win ties. If no rule matches, the template's purity is used.

    URLs that are null or lack ``://`` have an empty host and path, and are classified as one group.
    Duplicate rows are each counted and classified. If there are no labels, all purities are 1. Other columns are
    ignored, and empty input returns no rows.

    Returns:
        ``page_id``, ``host``, ``path``, the matching ``rule`` or null, ``verdict``, ``template`` and ``purity``.
    """
    host, path = F.col("host"), F.col("path")
    url_parts = [
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    ]
    urls = pages.select("page_id", *url_parts, F.col("good").cast("double"))
    urls = materialize(urls.withColumn("shape", _normalize_path(path)))
    counts = [
        F.count("good").alias("labelled"),
        F.sum(F.zeroifnull("good")).alias("good"),
    ]
    paths = urls.groupBy("host", "shape").agg(*counts)
    templates = _build_templates(materialize(paths), config).select(
        "host", "shape", "template", "purity"
    )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.prefix), rule.verdict != BLOCK)
    )
    rule_verdicts = [
        F.when(rule.fits(host, path), F.lit([rule.prefix, rule.verdict]))
        for rule in rules_by_priority
    ]
    template_verdict = F.array(
        F.lit(None), F.when(F.col("purity") < config.min_purity, BLOCK).otherwise(ALLOW)
    )
    return (
        urls.join(
            _maybe_broadcast(templates, "host", "shape", "template"), ["host", "shape"]
        )
        .withColumn("ruling", F.coalesce(*rule_verdicts, template_verdict))
        .withColumns({"rule": F.col("ruling")[0], "verdict": F.col("ruling")[1]})
        .select("page_id", "host", "path", "rule", "verdict", "template", "purity")
    )


def _normalize_path(path: Column) -> Column:
    """Strip the leading and trailing slash, and replace long hexadecimal ids and numbers with wildcards."""
    trimmed = F.regexp_replace(path, r"^/|/\z", "")
    return F.regexp_replace(
        F.regexp_replace(trimmed, "[0-9a-fA-F-]{16,}+", "{id}"), "[0-9]++", "{n}"
    )


def _build_templates(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Build all hosts' trees level by level. Each distinct path tracks the template and purity of its current node."""
    segments = F.split("shape", "/")
    global_purity, max_depth = paths.select(
        F.try_divide(F.sum("good"), F.sum("labelled")), F.max(F.size(segments))
    ).first()
    root_columns = {
        "template": F.lit(""),
        "purity": F.lit(1.0 if global_purity is None else global_purity),
        "node_labelled": F.lit(-1),
    }
    paths = _with_node_stats(paths.withColumns(root_columns), config)
    finalized_dfs = []
    for level in range(max_depth or 0):
        if level >= config.levels:
            if (
                splittable_nodes := _find_splittable_nodes(
                    paths, F.size(segments) > level, config
                )
            ).isEmpty():
                break
            finalized_dfs.append(
                paths.join(splittable_nodes, ["host", "template"], "left_anti")
            )
            paths = paths.join(splittable_nodes, ["host", "template"], "left_semi")
        paths = paths.withColumn("segment", F.get(segments, level))
        segment_pattern = F.when(F.col("stands_out"), F.col("segment")).otherwise("*")
        suffix = F.when(
            F.col("segment").isNotNull(), F.concat(F.lit("/"), segment_pattern)
        ).otherwise("")
        flagged_paths = paths.join(
            _find_significant_branches(paths, config),
            ["host", "template", "segment"],
            "left",
        )
        paths = _with_node_stats(
            flagged_paths.withColumn("template", F.concat("template", suffix)).drop(
                "stands_out"
            ),
            config,
        )
    return (
        materialize(reduce(DataFrame.unionByName, finalized_dfs, paths))
        if finalized_dfs
        else paths
    )


def _find_splittable_nodes(
    paths: DataFrame, has_more_segments: Column, config: TemplateTreeConfig
) -> DataFrame:
    """Return nodes that have enough labels at deeper levels and whose paths differ in their rate of good labels."""
    good_rate = F.try_divide("good", "labelled")
    is_splittable = (
        F.sum(F.when(has_more_segments, F.col("labelled"))) >= config.min_labels
    ) & (F.min(good_rate) < F.max(good_rate))
    nodes = paths.groupBy("host", "template").agg(is_splittable.alias("is_undecided"))
    return _maybe_broadcast(
        materialize(nodes.filter("is_undecided").drop("is_undecided")),
        "host",
        "template",
    )


def _find_significant_branches(
    paths: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return branches that differ significantly from their siblings under a two-proportion z-test."""
    labelled, good, node_labelled, node_good = map(
        F.col, (*_COUNT_COLUMNS, "node_labelled", "node_good")
    )
    pooled_rate = F.try_divide(node_good, node_labelled)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * labelled
        * F.try_divide(node_labelled - labelled, node_labelled)
    )
    z_score = F.try_divide(
        F.abs(good - pooled_rate * labelled), F.sqrt(F.greatest(variance, F.lit(0.0)))
    )
    key_columns = ("host", "template", "segment")
    branches = paths.groupBy(*key_columns, node_labelled, node_good).agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    significant = branches.filter(
        (labelled >= config.min_labels) & (z_score >= config.min_z_score)
    )
    return _maybe_broadcast(
        materialize(significant.select(*key_columns, F.lit(True).alias("stands_out"))),
        *key_columns,
    )


def _with_node_stats(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Add template counts and purity to each path. A node with all of its parent's labels inherits its purity."""
    nodes = materialize(
        paths.groupBy("host", "template").agg(
            *(F.sum(c).alias(f"own_{c}") for c in _COUNT_COLUMNS)
        )
    )
    smoothed = F.try_divide(
        F.col("own_good") + config.smoothing * F.col("purity"),
        F.col("own_labelled") + config.smoothing,
    )
    purity = F.coalesce(
        F.when(F.col("own_labelled") != F.col("node_labelled"), smoothed), "purity"
    )
    joined_df = paths.join(
        _maybe_broadcast(nodes, "host", "template"), ["host", "template"]
    )
    node_counts = (F.col(f"own_{c}").alias(f"node_{c}") for c in _COUNT_COLUMNS)
    return materialize(
        joined_df.select(
            "host",
            "shape",
            *_COUNT_COLUMNS,
            "template",
            purity.alias("purity"),
            *node_counts,
        )
    )


def _maybe_broadcast(materialized_df: DataFrame, *text_columns: str) -> DataFrame:
    return broadcast_if_small(
        materialized_df, F.octet_length(F.concat_ws("", *text_columns)) + 64
    )
