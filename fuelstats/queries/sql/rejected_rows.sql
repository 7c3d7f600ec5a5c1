SELECT given.*,
       array_to_string(list_transform(
           [{name: 'displ', cell: given.displ, fits: displ BETWEEN 0.5 AND 10},
            {name: 'year', cell: given.year, fits: year BETWEEN 1980 AND 2030},
            {name: 'cyl', cell: given.cyl, fits: cyl BETWEEN 2 AND 16},
            {name: 'cty', cell: given.cty, fits: cty BETWEEN 5 AND 100},
            {name: 'hwy', cell: given.hwy, fits: hwy BETWEEN 5 AND 100}],
           lambda n: n.name || CASE WHEN n.cell IS NULL OR n.cell IN $null_tokens THEN ':missing'
                                    WHEN n.fits IS NULL THEN ':unparsable'
                                    WHEN NOT n.fits THEN ':out_of_range' END), ',') AS reasons
FROM parsed_raw
WHERE NOT is_valid
