SELECT first(class ORDER BY median_combined_mpg DESC, class) AS most_efficient_class,
       max(median_combined_mpg) AS most_efficient_class_median_mpg,
       first(class ORDER BY median_combined_mpg, class) AS least_efficient_class,
       min(median_combined_mpg) AS least_efficient_class_median_mpg,
       (SELECT manufacturer FROM manufacturer_medians WHERE position = 1) AS top_manufacturer,
       (SELECT max(median_combined_mpg) FROM manufacturer_medians) AS top_manufacturer_median_mpg
FROM class_medians
