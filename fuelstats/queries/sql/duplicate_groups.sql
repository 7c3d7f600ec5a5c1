SELECT manufacturer, model, displ, year, cyl, trans, drv, cty, hwy, fl, class,
       count(*) AS copies, is_valid
FROM parsed_raw
GROUP BY ALL
HAVING count(*) > 1
