SELECT label AS metric, paired_models, median_change,
       if(label = 'fuel_intensity', fell, rose) AS models_improved, stayed AS models_unchanged,
       if(label = 'fuel_intensity', rose, fell) AS models_declined,
       wilcoxon_statistic, wilcoxon_pvalue
FROM change_tests
WHERE split_by = 'metric'
