WITH towns AS (
  SELECT accident_id, substr(upper(any_value(trim(commune_code, ' "'))), 1, 2) AS department
  FROM crashes JOIN latest USING (accident_id, received_at) GROUP BY accident_id
),
filed AS (
  SELECT accident_id, upper(trim(road_number, ' "')) AS road_number,
    list_transform(
      [road_category, traffic_regime, lane_count, cycle_lane, longitudinal_profile, upstream_marker, upstream_distance, plan_layout,
       surface, infrastructure, situation, near_school],
      lambda v: regexp_replace(translate(v, '()', ''), '^[\s"]+|[\s"]+$', '', 'g')) AS codes
  FROM crash_places
),
coded AS (
  SELECT accident_id, road_number, list_transform(codes, lambda v: CASE WHEN v = '-1' THEN 0 WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER) END) AS c
  FROM filed
),
points AS (
  SELECT DISTINCT department, c[1] AS road_category, road_number, 1000 * c[6]::BIGINT + c[7] AS pos, accident_id
  FROM coded JOIN towns USING (accident_id)
  WHERE len(list_filter(c, lambda v: v IS NULL)) = 0 AND (c[6] <> 0 OR c[7] <> 0) AND road_number <> '' AND department <> ''
),
steps AS (
  SELECT *, coalesce(pos - lag(pos) OVER road > 500, true) AS opens FROM points WINDOW road AS (PARTITION BY department, road_category, road_number ORDER BY pos)
),
numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY department, road_category, road_number ORDER BY pos) AS stretch FROM steps
),
ends AS (
  SELECT department, road_category, road_number, stretch, min(pos) AS start_m, max(pos) AS end_m FROM numbered GROUP BY ALL
),
deaths AS (SELECT accident_id, count(*) FILTER (severity = 4) AS killed FROM persons GROUP BY accident_id)
SELECT department, road_category, road_number, start_m, end_m, count(*) AS accidents, coalesce(sum(killed), 0)::BIGINT AS killed
FROM (SELECT DISTINCT department, road_category, road_number, stretch, accident_id FROM numbered)
JOIN ends USING (department, road_category, road_number, stretch) LEFT JOIN deaths USING (accident_id)
GROUP BY department, road_category, road_number, start_m, end_m
