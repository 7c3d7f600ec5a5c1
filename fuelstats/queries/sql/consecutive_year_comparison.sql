SELECT try_cast(label AS INTEGER) AS newer_year, paired_models, median_change AS median_change_mpg,
       rose AS models_improved, stayed AS models_unchanged, fell AS models_declined,
       wilcoxon_statistic, wilcoxon_pvalue
FROM change_tests
WHERE split_by = 'step'
