"""Compute empirical Bayes priors over a site hierarchy using grouped aggregations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
)

from idlewatch.llm.columns import total
from idlewatch.operators.joins import lookup_join
from idlewatch.session import stage, store_with_metrics

# Bounds on the strength of the parent prior, as a pseudo-count of rows. The maximum applies when
# sampling noise explains all the variance between a level's groups.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e12


def with_site_priors(
    df: DataFrame, probs_col: str, n_classes: int, levels: Sequence[str]
) -> DataFrame:
    """Add ``prior``, the class probabilities estimated from the other rows of the same site.

    ``probs_col`` holds an array of ``n_classes`` probabilities, and ``levels`` lists nested
    grouping keys from coarsest to finest. At each level the group mean is shrunk towards the parent
    prior, or towards the global mean at the top level. Shrinkage strength is estimated from the
    level's between-group variance. Group means are leave-one-out to avoid double-counting a row's
    own evidence, and a null key skips its level. ``df`` is scanned twice.
    """
    sum_cols = [f"sum_{k}" for k in range(n_classes)]
    row_probs = [col(probs_col)[k] for k in range(n_classes)]
    leaf_groups, (n_rows, *totals) = store_with_metrics(
        stage,
        df.groupBy(*levels).agg(
            count("*").cast("double").alias("n"),
            F.sum(total(prob * prob for prob in row_probs)).alias("squares"),
            *[F.sum(prob).alias(name) for prob, name in zip(row_probs, sum_cols)],
        ),
        *[coalesce(F.sum(name), lit(0.0)) for name in ("n", *sum_cols)],
    )
    rollup_aggs = [F.sum(name).alias(name) for name in ("n", "squares", *sum_cols)]
    groups = [
        leaf_groups.groupBy(*levels[:depth]).agg(*rollup_aggs)
        for depth in range(1, len(levels))
    ]
    strengths = _estimate_strengths([*groups, leaf_groups], levels, sum_cols)

    stats_struct = struct("n", *sum_cols)
    site_stats = leaf_groups.select(*levels, stats_struct.alias(f"tally_{levels[-1]}"))
    for depth, group in enumerate(groups, 1):
        group_stats = group.select(
            *levels[:depth], stats_struct.alias(f"tally_{levels[depth - 1]}")
        )
        site_stats = lookup_join(
            site_stats, group_stats, levels[:depth], nulls_match=True
        )

    prior = [lit((value + 1 / max(n_classes, 2)) / (n_rows + 1)) for value in totals]
    for level in levels:
        level_stats, strength = col(f"tally_{level}"), strengths[level]
        has_key = isnotnull(level).cast("double")
        prior = [
            (
                has_key * greatest(level_stats[name] - prob, lit(0.0))
                + strength * parent_prior
            )
            / (has_key * (level_stats.n - 1) + strength)
            for name, prob, parent_prior in zip(sum_cols, row_probs, prior)
        ]
    joined = lookup_join(df, site_stats, levels, nulls_match=True)
    return joined.select(*df.columns, array(*prior).alias("prior"))


def _estimate_strengths(
    groups: Sequence[DataFrame], levels: Sequence[str], sum_cols: Sequence[str]
) -> dict[str, float]:
    """Estimate each level's within-group to between-sibling variance ratio (method of moments)."""
    n = col("n")
    explained = F.sum(total(col(name) ** 2 for name in sum_cols) / n)
    moments = {
        "within": F.sum("squares") - explained,
        "within_freedom": F.sum(n - 1),
        "between": explained - total(F.sum(name) ** 2 for name in sum_cols) / F.sum(n),
        "between_freedom": count("*") - 1,
        "weight": F.sum(n) - F.sum(n * n) / F.sum(n),
    }
    level_moments = [
        group.filter(isnotnull(level))
        .groupBy(lit(level).alias("level"), *levels[:depth])
        .agg(*[moment.alias(name) for name, moment in moments.items()])
        .select("level", *moments)
        for depth, (level, group) in enumerate(zip(levels, groups))
    ]
    pooled = reduce(DataFrame.unionByName, level_moments).groupBy("level")
    strengths = dict.fromkeys(levels, _MAX_STRENGTH)
    for row in pooled.agg(*[F.sum(name).alias(name) for name in moments]).collect():
        if row.within_freedom and row.between_freedom:
            within_var = row.within / row.within_freedom
            between_var = (row.between - row.between_freedom * within_var) / row.weight
            if between_var > 0:
                strengths[row.level] = min(
                    max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH
                )
    return strengths
