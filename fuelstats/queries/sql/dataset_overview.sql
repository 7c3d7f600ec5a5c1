SELECT min(year) AS first_year, max(year) AS last_year, count(*) AS configurations,
       count(DISTINCT manufacturer) AS manufacturer_count, count(DISTINCT model) AS model_count,
       median(hwy) AS median_highway_mpg, median(cty) AS median_city_mpg,
       median(combined_mpg) AS median_combined_mpg
FROM clean_vehicles
