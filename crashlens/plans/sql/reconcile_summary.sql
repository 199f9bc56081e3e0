SELECT coalesce(d.accident_id, s.accident_id) AS accident_id,
  d.person_count AS details_person_count, s.person_count AS source_person_count,
  d.max_severity AS details_max_severity, s.max_severity AS source_max_severity,
  (d.person_count IS NOT DISTINCT FROM s.person_count)
    AND (d.max_severity IS NOT DISTINCT FROM s.max_severity) AS matches
FROM (SELECT DISTINCT accident_id, person_count, max_severity FROM details) d
FULL JOIN summary s ON s.accident_id = d.accident_id
