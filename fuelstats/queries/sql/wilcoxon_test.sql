SELECT coalesce(max(rose + fell), 0) AS nonzero_pairs,
       coalesce(max(COLUMNS(['positive_rank_sum', 'negative_rank_sum', 'wilcoxon_statistic'])), 0),
       max(z_score) AS z_score, max(wilcoxon_pvalue) AS wilcoxon_pvalue
FROM change_tests
WHERE split_by = 'all'
