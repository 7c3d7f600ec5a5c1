-- The clean ratings as they are read back from CSV.
SELECT if($texts IN $null_tokens, NULL, $texts), displ, year, cyl, cty, hwy, combined_mpg
FROM clean_vehicles
