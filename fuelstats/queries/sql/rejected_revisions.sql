SELECT *,
       array_to_string(list_transform(
           [{name: 'displ', cell: displ, low: 0.5, high: 10},
            {name: 'year', cell: year, low: 1980, high: 2030},
            {name: 'cyl', cell: cyl, low: 2, high: 16},
            {name: 'cty', cell: cty, low: 5, high: 100},
            {name: 'hwy', cell: hwy, low: 5, high: 100}],
           lambda n: n.name || CASE WHEN n.cell IS NULL OR n.cell::VARCHAR = 'nan' THEN ':missing'
                                    WHEN n.cell NOT BETWEEN n.low AND n.high THEN ':out_of_range'
                               END), ',') AS reasons
FROM (SELECT DISTINCT ON (revision_id) * FROM rating_revisions)
WHERE change_kind <> 'delete' AND reasons <> ''
