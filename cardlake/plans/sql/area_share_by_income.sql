SELECT band AS income_group, property_area,
       CASE WHEN sum(n) OVER (PARTITION BY band) <> 0 THEN 100.0 * n / sum(n) OVER (PARTITION BY band) END AS pct
FROM (
  SELECT min(property_area) AS property_area, 'Low' AS band, count(*) FILTER (WHERE lower(income) = 'low') AS n
  FROM loans GROUP BY lower(property_area)
  UNION ALL
  SELECT min(property_area), 'Medium', count(*) FILTER (WHERE lower(income) = 'medium') FROM loans GROUP BY lower(property_area)
  UNION ALL
  SELECT min(property_area), 'High', count(*) FILTER (WHERE lower(income) = 'high') FROM loans GROUP BY lower(property_area))
