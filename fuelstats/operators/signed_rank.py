"""The two-sided Wilcoxon signed-rank test (Wilcoxon, 1945) on paired differences, per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, signum, sqrt, try_divide

from fuelstats.functions.numeric import two_sided_normal_pvalue
from fuelstats.operators.distribution import Distribution
from fuelstats.operators.groups import GroupedRows
from fuelstats.operators.ordering import (
    WEIGHT_BEFORE,
    TieMethod,
    with_rank,
    with_running_total,
)
from fuelstats.operators.tally import count_where, total


def with_signed_ranks(
    pairs: DataFrame, diff_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Drop zero differences and rank the rest by magnitude as ``abs_rank`` and ``signed_rank``."""
    nonzero_pairs = GroupedRows.of(pairs.filter(col(diff_col) != 0), keys)
    ranked = with_rank(nonzero_pairs, "abs_rank", F.abs(diff_col), TieMethod.AVERAGE)
    return ranked.withColumn("signed_rank", signum(diff_col) * col("abs_rank"))


def signed_rank_test(differences: Distribution) -> DataFrame:
    """Test whether each group's paired differences are centred on zero.

    Zeros are dropped and tied magnitudes get their average rank. The p-value uses the normal
    approximation at every sample size, with a tie correction but no continuity correction. If there
    are no nonzero differences, the statistic is 0 and the z-score and p-value are null.
    """
    keys = differences.keys
    (diff,) = map(col, differences.columns)
    num_positive = col("_gains")
    num_negative = col("_losses")
    magnitudes = differences.counts.groupBy(*keys, F.abs(diff).alias("_size")).agg(
        count_where(diff > 0).alias("_gains"), count_where(diff < 0).alias("_losses")
    )
    cumulative = with_running_total(
        differences.groups.with_rows(magnitudes), ["_size"], num_positive + num_negative
    )

    # Cast to double because cubed counts overflow a 64-bit integer at about two million pairs.
    tie_count = (num_positive + num_negative).cast("double")
    rank = col(WEIGHT_BEFORE) + (tie_count + 1) / 2
    rank_sums = cumulative.groupBy(*keys).agg(
        total(num_positive + num_negative).alias("nonzero_pairs"),
        total(rank * num_positive).alias("positive_rank_sum"),
        total(rank * num_negative).alias("negative_rank_sum"),
        total(tie_count * tie_count * tie_count - tie_count).alias("_tie_term"),
    )
    n = col("nonzero_pairs").cast("double")
    statistic = least("positive_rank_sum", "negative_rank_sum")
    variance = n * (n + 1) * (2 * n + 1) / 24 - col("_tie_term") / 48
    z_score = try_divide(statistic - n * (n + 1) / 4, sqrt(variance))
    return (
        rank_sums.withColumns({"wilcoxon_statistic": statistic, "z_score": z_score})
        .withColumn("wilcoxon_pvalue", two_sided_normal_pvalue(col("z_score")))
        .drop("_tie_term")
    )
