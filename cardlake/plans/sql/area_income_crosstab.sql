SELECT min(property_area) AS property_area,
       count(*) FILTER (WHERE lower(income) = 'low') AS low,
       count(*) FILTER (WHERE lower(income) = 'medium') AS medium,
       count(*) FILTER (WHERE lower(income) = 'high') AS high
FROM loans GROUP BY lower(property_area)
