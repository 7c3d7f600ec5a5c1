"""Hierarchical empirical Bayes estimates of document quality at path, host and corpus level.

Each host's rate of good documents has a beta prior centred on the corpus rate, and each path's rate
has one centred on its host's rate. Prior strengths are estimated by the method of moments. If sites
vary no more than sampling noise explains, they are all shrunk to the parent level. Sites with few
documents are always shrunk more than large ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from fuelstats.operators.joins import join_lookup
from fuelstats.workspace import checkpoint

# Bounds on the prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9


def with_site_rates(df: DataFrame, outcome_col: str) -> DataFrame:
    """Add ``host_rate`` and ``path_rate``, the posterior means of an ``outcome_col`` in [0, 1].

    ``df`` must have non-null ``host`` and ``path`` keys, and each path must belong to one host.
    The rates exclude the row's own outcome (leave-one-out), so they can be used as its prior.
    """
    outcome = col(outcome_col)
    path_stats = checkpoint(
        df.groupBy("host", "path").agg(
            F.count("*").alias("path_n"),
            F.sum(outcome).alias("path_sum"),
            F.sum(outcome * outcome).alias("path_squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        *(
            F.sum(f"path_{name}").alias(f"host_{name}")
            for name in ("n", "sum", "squares")
        )
    )
    count, total = host_stats.agg(F.sum("host_n"), F.sum("host_sum")).first()
    corpus_rate = lit(((total or 0) + 1) / ((count or 0) + 2))
    host_strength = _estimate_prior_strength(host_stats, "host", corpus_rate)
    site_stats = checkpoint(
        join_lookup(path_stats, host_stats, ["host"], weight="host_n").drop("host")
    )
    path_strength = _estimate_prior_strength(
        site_stats, "path", _posterior_mean("host", corpus_rate, host_strength)
    )

    host_rate = _posterior_mean("host", corpus_rate, host_strength, without=outcome)
    path_rate = _posterior_mean("path", host_rate, path_strength, without=outcome)
    return join_lookup(df, site_stats, ["path"], weight="path_n").select(
        *df.columns, host_rate.alias("host_rate"), path_rate.alias("path_rate")
    )


def _posterior_mean(
    level: str, prior: Column, strength: float, without: Column | None = None
) -> Column:
    count = col(f"{level}_n")
    total = col(f"{level}_sum")
    if without is not None:
        count = count - 1
        total = greatest(total - without, lit(0.0))
    return (total + strength * prior) / (count + strength)


def _estimate_prior_strength(
    group_stats: DataFrame, level: str, prior: Column
) -> float:
    """Estimate the ratio of within-group variance to between-group variance around ``prior``."""
    count, total, sum_squares = (
        col(f"{level}_{name}") for name in ("n", "sum", "squares")
    )
    group_count, row_count, ss_within, ss_between = group_stats.agg(
        F.count("*"),
        F.sum(count),
        F.sum(sum_squares - total * total / count),
        F.sum(count * (total / count - prior) ** 2),
    ).first()
    if not group_count or row_count == group_count:
        return _MAX_STRENGTH
    var_within = ss_within / (row_count - group_count)
    var_between = (ss_between - group_count * var_within) / row_count
    return (
        min(max(var_within / var_between, _MIN_STRENGTH), _MAX_STRENGTH)
        if var_between > 0
        else _MAX_STRENGTH
    )
