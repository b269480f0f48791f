"""URL classification using a per-host tree of path templates learned from labelled pages.

Paths form a trie of segments. Numbers and opaque ids are replaced with placeholders by pattern. Sibling branches with
statistically indistinguishable labels are then merged into ``*``, top-down, until convergence. Each leaf is a
template, which is rejected if, after smoothing, most of its labelled pages are bad.

The tree is stored as a table of paths, and every step is an aggregation or salted join, so a host can be any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from stayflow.llm.columns import alias_columns
from stayflow.llm.url_rules import Rule, match_longest_rule, url_host, url_path
from stayflow.operators.joins import lookup
from stayflow.scratch import frees_scratch, materialize

WILDCARD = "*"

# Branches with fewer labels than this are merged only if the parent's fan-out indicates a variable segment.
MIN_BRANCH_LABELS = 5
VARIABLE_FAN_OUT = 10
# A branch differs from its siblings if its bad-page rate is more than this many standard errors from theirs.
Z_SCORE_THRESHOLD = 2.58

_COUNT_COLUMNS = ("n_labelled", "n_bad")


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = (), **options) -> DataFrame:
    """Add the ``judge_templates`` columns, the longest matching ``rule``, if any, and an allow/block ``verdict``.

    Rules take precedence over templates.
    """
    scored = judge_templates(pages, **options).withColumn(
        "rule", match_longest_rule(rules)
    )
    template_verdict = when(col("template_rejected"), "block").otherwise("allow")
    return scored.withColumns(
        {
            "verdict": coalesce("rule.verdict", template_verdict),
            "rule": col("rule.name"),
        }
    )


@frees_scratch
def judge_templates(
    pages: DataFrame,
    min_purity: float = 0.7,
    prior_bad_share: float = 0.25,
    prior_weight: float = 4.0,
) -> DataFrame:
    """Add ``host``, ``path``, ``template``, ``bad_purity`` and ``template_rejected`` to rows of ``url`` and ``is_bad``.

    ``is_bad`` is null for unlabelled pages. A template's ``bad_purity`` is the fraction of its labelled pages that are
    bad, smoothed with ``prior_weight`` pseudo-counts at a bad rate of ``prior_bad_share``. A template is rejected when
    ``bad_purity >= min_purity``, so a few bad pages do not cause a rejection, and a template without labels passes.

    All rows and other columns are preserved, and duplicate rows are each counted. Null and malformed URLs map to the
    empty host and the empty template.
    """
    normalized_path = transform(split(url_path(), "/"), _normalize_segment).alias(
        "shape"
    )
    urls = pages.select(
        struct("*").alias("page"),
        url_host().alias("host"),
        url_path().alias("path"),
        normalized_path,
    )
    urls = materialize(urls.withColumn("row_id", monotonically_increasing_id()))
    is_bad = col("page.is_bad").cast("boolean")
    counts = count(is_bad).alias("n_labelled"), count_if(is_bad).alias("n_bad")
    paths = _merge_branches(
        urls.groupBy("host", "shape").agg(*counts).withColumn("segments", col("shape"))
    )

    purity = (F.sum("n_bad") + prior_bad_share * prior_weight) / (
        F.sum("n_labelled") + prior_weight
    )
    leaves = paths.groupBy("host", "segments").agg(purity.alias("bad_purity"))
    templates = materialize(
        lookup(paths.drop(*_COUNT_COLUMNS), leaves, ["host", "segments"])
    )
    new_cols = {
        "host": col("host"),
        "path": col("path"),
        "template": array_join("segments", "/"),
        "bad_purity": col("bad_purity"),
        "template_rejected": col("bad_purity") >= min_purity,
    }
    passthrough_cols = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_cols
    ]
    scored = lookup(urls, templates, ["host", "shape"], spread_by=["row_id"])
    return scored.select(*passthrough_cols, *alias_columns(new_cols))


def _normalize_segment(segment: Column) -> Column:
    """Replace long hex strings containing a digit, such as UUIDs, with ``<id>``, and other digit runs with ``<n>``."""
    without_ids = regexp_replace(
        segment, r"^(?=[a-fA-F-]*[0-9])[0-9a-fA-F-]{16,}(?![a-zA-Z0-9])", "<id>"
    )
    return regexp_replace(without_ids, "[0-9]+", "<n>")


def _merge_branches(paths: DataFrame) -> DataFrame:
    """Replace the mergeable ``segments`` of each path with wildcards.

    Each pass evaluates all nodes but merges only the shallowest mergeable one per path, since that gives its
    descendants new siblings. The number of merge passes is the most wildcards added to any one path.
    """
    while True:
        paths = materialize(paths)
        path_segments = paths.select(
            "*", posexplode("segments").alias("depth", "segment")
        ).select(
            xxhash64("shape").alias("path_id"),
            "host",
            expr("xxhash64(depth, slice(segments, 1, depth)) AS parent"),
            "depth",
            "segment",
            *_COUNT_COLUMNS,
        )
        mergeable = materialize(_find_mergeable_nodes(path_segments))
        if mergeable.isEmpty():
            return paths
        candidates = lookup(
            path_segments,
            mergeable,
            mergeable.columns,
            "left_semi",
            spread_by=["path_id"],
        )
        merge_depths = candidates.groupBy("host", "path_id").agg(
            F.min("depth").alias("depth")
        )
        with_depth = paths.withColumn("path_id", xxhash64("shape")).join(
            merge_depths, ["host", "path_id"], "left"
        )
        merged = transform(
            "segments",
            lambda part, depth: when(depth == col("depth"), WILDCARD).otherwise(part),
        )
        paths = with_depth.withColumn("segments", merged).select(*paths.columns)


def _find_mergeable_nodes(path_segments: DataFrame) -> DataFrame:
    """Find nodes whose bad rate is close to their siblings', with another such sibling or a wildcard to merge with."""
    parent_key = ["host", "parent"]
    nodes = materialize(
        path_segments.groupBy(*parent_key, "segment").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )
    parent_stats = nodes.groupBy(*parent_key).agg(
        count("*").alias("fan_out"),
        F.sum("n_labelled").alias("all_labelled"),
        F.sum("n_bad").alias("all_bad"),
    )
    children = lookup(
        nodes,
        parent_stats.where("fan_out > 1"),
        parent_key,
        "inner",
        ["segment"],
        frequency="fan_out",
    )

    # Two-proportion z-test of each child against its siblings, rearranged to avoid division by zero.
    n_labelled = col("n_labelled")
    total_labelled = greatest("all_labelled", lit(1))
    pooled_rate = col("all_bad") / total_labelled
    variance = (
        n_labelled * pooled_rate * (1 - pooled_rate) * (1 - n_labelled / total_labelled)
    )
    differs = (
        F.abs(col("n_bad") - n_labelled * pooled_rate)
        > Z_SCORE_THRESHOLD * sqrt(variance) + 1e-9
    )
    is_comparable = (n_labelled >= MIN_BRANCH_LABELS) | (
        col("fan_out") >= VARIABLE_FAN_OUT
    )
    is_wildcard = col("segment") == WILDCARD
    candidates = materialize(
        children.where(is_wildcard | (is_comparable & ~differs)).select(
            *parent_key, "segment"
        )
    )
    mergeable_groups = candidates.groupBy(*parent_key).count().where("count > 1")
    return lookup(
        candidates.where(~is_wildcard),
        mergeable_groups,
        parent_key,
        "left_semi",
        frequency="count",
    )
