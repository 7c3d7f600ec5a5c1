-- The p-value integrates the normal density beyond |z| by the trapezoid rule on a log scale.
SELECT *,
       least(positive_rank_sum, negative_rank_sum) AS wilcoxon_statistic,
       (wilcoxon_statistic - n * (n + 1) / 4)
           / sqrt(nullif(n * (n + 1) * (2 * n + 1) / 24 - tie_term / 48, 0)) AS z_score,
       sqrt(2 / pi()) / 20 * list_sum(list_transform(
           range(-800, 80), lambda k: exp(k / 20 - pow(abs(z_score) + exp(k / 20), 2) / 2)
       )) AS wilcoxon_pvalue
FROM (
    SELECT split_by, label, count(*) AS paired_models, median(change) AS median_change,
           count(*) FILTER (change > 0) AS rose, count(*) FILTER (change = 0) AS stayed,
           count(*) FILTER (change < 0) AS fell, (rose + fell)::DOUBLE AS n,
           coalesce(sum(lowest + (tied - 1) / 2) FILTER (change > 0), 0) AS positive_rank_sum,
           coalesce(sum(lowest + (tied - 1) / 2) FILTER (change < 0), 0) AS negative_rank_sum,
           sum(tied * tied - 1) FILTER (change <> 0) AS tie_term
    FROM (
        SELECT *,
               rank() OVER (PARTITION BY split_by, label, change = 0 ORDER BY abs(change))
                   AS lowest,
               count(*) OVER (PARTITION BY split_by, label, abs(change)) AS tied
        FROM grouped_changes
    )
    GROUP BY split_by, label
)
