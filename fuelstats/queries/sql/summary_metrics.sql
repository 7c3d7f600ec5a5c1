WITH document AS (
    SELECT to_json({
        data_quality: (SELECT data_quality FROM data_quality),
        years: [first_year, last_year],
        source_observations_by_year:
            (SELECT map(list(year), list(configurations)) FROM year_coverage),
        manufacturer_count: manufacturer_count,
        model_count: model_count,
        median_highway_mpg: median_highway_mpg,
        median_city_mpg: median_city_mpg,
        median_combined_mpg: median_combined_mpg,
        year_comparison: (
            SELECT map(list(year), list(struct_pack(*COLUMNS(* EXCLUDE (year))))) FROM year_medians
        ),
        paired_comparison: {
            older_year: 1999, newer_year: 2008, paired_models: paired_models,
            median_change_mpg: median_change, models_improved: rose, models_unchanged: stayed,
            models_declined: fell, wilcoxon_statistic: wilcoxon_statistic,
            wilcoxon_pvalue: wilcoxon_pvalue
        },
        most_efficient_class: most_efficient_class,
        most_efficient_class_median_mpg: most_efficient_class_median_mpg,
        least_efficient_class: least_efficient_class,
        least_efficient_class_median_mpg: least_efficient_class_median_mpg,
        manufacturer_minimum_distinct_models: 3,
        top_manufacturer: top_manufacturer,
        top_manufacturer_median_mpg: top_manufacturer_median_mpg
    }) AS body
    FROM dataset_overview
    JOIN efficiency_leaders ON true
    JOIN change_tests ON split_by = 'all'
)
SELECT translate(fullkey[3:], '[]"', '.') AS path,
       if(type = 'VARCHAR', NULL, try_cast(atom ->> '$' AS DOUBLE)) AS number_value,
       if(type = 'VARCHAR', atom ->> '$', NULL) AS text_value
FROM document, json_tree(body)
WHERE type NOT IN ('OBJECT', 'ARRAY')
