"""Allow or block URLs using explicit rules, falling back to a per-host tree of path templates.

The tree is built one path level at a time, for all hosts at once, by aggregating over the distinct
normalized paths (`shape`). Among the branches of a node:

- numbers, identifiers and high-cardinality rare segments are replaced with the wildcard `*`;
- frequent segments with the same majority label are merged into `{clean}` or `{unwanted}`;
- a branch whose labels differ significantly from the rest of its merge group keeps its own segment.

Merged branches share their subtrees, which pools their sparse labels. A template is blocked when its
purity (the smoothed fraction of unwanted labels) reaches a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.grouping import salted_left_join
from stockwright.sources.scratch import materialize

WILDCARD = "*"
# Matches a number, date or hexadecimal identifier, with an optional file extension.
_VARIABLE_SEGMENT = r"(?i)^(?:\d[\d_-]*+|(?=[a-f-]*+\d)[\da-f-]{8,}+)(?:\.\w{1,5})?$"
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with `path` on `host` and all of its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for building and scoring path templates."""

    min_support: int = 5  # minimum URL count for a segment to be frequent
    min_variants: int = (
        5  # minimum number of rare segments under a node to collapse them into a wildcard
    )
    max_z: float = (
        2.58  # maximum two-proportion z statistic for merging a branch (1% significance level)
    )
    levels: int = (
        8  # path levels expanded individually; the remainder of a path becomes a single branch
    )
    prior: float = 0.5  # purity of a template with no labels
    prior_weight: float = 2.0  # weight of the prior, as a pseudo-count of labels
    reject_at: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased; empty without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    unwanted: Column | None = None,
    settings: TreeSettings = TreeSettings(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return one row per page with its id, `host`, `path`, `rule`, `verdict`, `template` and template `purity`.

    The longest matching rule applies, and `block` wins ties. If no rule matches, the template determines
    the verdict. The tree is trained on `unwanted`, a boolean expression over `pages_df` that is null for
    unlabelled pages. Those pages use the verdict of their matching rule, if any, as the label.

    A null, empty or schemeless URL has an empty host and path, and URLs may have any length. Null ids
    pass through, duplicate rows are each counted and returned, and other columns are ignored. Empty input
    gives an empty result, and no template is blocked if there are no labels.
    """
    url = F.col(url_column).cast("string")
    parsed_df = pages_df.select(
        F.col(id_column).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        (F.lit(None) if unwanted is None else unwanted).cast("boolean").alias("label"),
    )
    urls_df = materialize(
        parsed_df.withColumns(
            {
                "fit": _match_longest_rule(rules),
                "shape": _normalize_path_segments(settings.levels),
            }
        ),
        "urls",
    )
    label = F.coalesce("label", F.col("fit.verdict") == "block")
    shape_counts_df = urls_df.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("unwanted"),
    )
    template_verdict = F.when(F.col("purity") >= settings.reject_at, "block").otherwise(
        "allow"
    )
    return salted_left_join(
        urls_df,
        _build_templates(shape_counts_df, settings),
        ["host", "shape"],
        ["id", "path"],
    ).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_path_segments(max_depth: int) -> Column:
    """Split the path into segments, replacing variable ones with the wildcard and joining those past `max_depth`."""
    raw_segments = F.array_remove(F.split("path", "/"), "")
    segments = F.transform(
        raw_segments,
        lambda segment: F.when(segment.rlike(_VARIABLE_SEGMENT), WILDCARD).otherwise(
            segment
        ),
    )
    return F.array_remove(F.split(F.array_join(segments, "/"), "/", max_depth + 1), "")


def _build_templates(shape_counts_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the `template` and `purity` for each host and shape."""
    tree_df = materialize(shape_counts_df.withColumn("template", F.lit("")), "url-tree")
    for level in range(tree_df.agg(F.max(F.size("shape"))).first()[0] or 0):
        tree_df = materialize(_extend_templates(tree_df, level, settings), "url-tree")
    purity = (F.sum("unwanted") + settings.prior * settings.prior_weight) / (
        F.sum("labelled") + settings.prior_weight
    )
    purity_df = tree_df.groupBy("host", "template").agg(purity.alias("purity"))
    template = (
        F.when(F.col("template") == "", "/")
        .otherwise(F.col("template"))
        .alias("template")
    )
    return salted_left_join(tree_df, purity_df, ["host", "template"], ["shape"]).select(
        "host", "shape", template, "purity"
    )


def _extend_templates(
    tree_df: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the segment at `level` to each template, generalising or merging it where the counts allow."""
    node_keys = ["host", "template"]
    count_sums = [F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS]
    segments_df = tree_df.withColumn("segment", F.get("shape", level))
    pool = (
        F.when(
            (F.col("segment") == WILDCARD) | (F.col("urls") < settings.min_support),
            WILDCARD,
        )
        .when(2 * F.col("unwanted") > F.col("labelled"), "{unwanted}")
        .when(F.col("labelled") > 0, "{clean}")
    )
    branches_df = (
        segments_df.groupBy(*node_keys, "segment")
        .agg(*count_sums)
        .withColumn("pool", pool)
        .dropna(subset=["segment", "pool"])
    )
    pools_df = branches_df.groupBy(*node_keys, "pool").agg(
        F.count("*").alias("members"),
        F.sum("labelled").alias("all_labelled"),
        F.sum("unwanted").alias("all_unwanted"),
    )
    has_min_members = F.col("members") >= F.when(
        F.col("pool") == WILDCARD, settings.min_variants
    ).otherwise(2)
    merged_df = salted_left_join(
        branches_df, pools_df, [*node_keys, "pool"], ["segment"]
    ).filter(has_min_members & (_branch_z_score() <= settings.max_z))
    joined_df = salted_left_join(
        segments_df,
        merged_df.select(*node_keys, "segment", "pool"),
        [*node_keys, "segment"],
        ["shape"],
    )
    extended_template = F.concat_ws("/", "template", F.coalesce("pool", "segment"))
    return joined_df.withColumn("template", extended_template).select(tree_df.columns)


def _branch_z_score() -> Column:
    """Return the absolute z-score of a branch's unwanted rate against the rest of its pool, or 0 if undefined."""
    n_branch = F.col("labelled")
    n_rest = F.col("all_labelled") - F.col("labelled")
    rate_diff = F.try_divide("unwanted", n_branch) - F.try_divide(
        F.col("all_unwanted") - F.col("unwanted"), n_rest
    )
    pooled_rate = F.try_divide("all_unwanted", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), n_branch) + F.try_divide(F.lit(1), n_rest))
    )
    return F.coalesce(F.abs(F.try_divide(rate_diff, F.sqrt(variance))), F.lit(0.0))
