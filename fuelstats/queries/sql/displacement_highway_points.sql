SELECT year, displ, hwy FROM clean_vehicles
