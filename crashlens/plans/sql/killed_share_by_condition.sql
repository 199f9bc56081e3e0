SELECT light, weather, surface, count(*)::BIGINT AS persons,
  count(*) FILTER (WHERE severity = 4)::BIGINT AS killed,
  100.0 * count(*) FILTER (WHERE severity = 4) / count(*) AS killed_pct
FROM details GROUP BY light, weather, surface
