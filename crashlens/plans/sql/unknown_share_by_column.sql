SELECT 'crashes' AS source, 'day' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE day IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(day, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE day IS NOT NULL AND NOT (regexp_replace(day, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(day, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(day, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crashes' AS source, 'month' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE month IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(month, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE month IS NOT NULL AND NOT (regexp_replace(month, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(month, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(month, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crashes' AS source, 'year' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE year IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(year, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE year IS NOT NULL AND NOT (regexp_replace(year, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(year, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(year, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crashes' AS source, 'time_of_day' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE time_of_day IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(time_of_day, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE time_of_day IS NOT NULL AND NOT (regexp_full_match((CASE WHEN contains(translate(time_of_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '"', ''), ':') OR contains(translate(time_of_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '"', ''), '.') THEN regexp_extract(translate(time_of_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '"', ''), '^([^:.]*)', 1) ELSE substr(translate(time_of_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '"', ''), 1, 2) END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN contains(translate(time_of_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '"', ''), ':') OR contains(translate(time_of_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '"', ''), '.') THEN regexp_extract(translate(time_of_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '"', ''), '^([^:.]*)', 1) ELSE substr(translate(time_of_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || '"', ''), 1, 2) END) AS INTEGER) IS NOT NULL))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crashes' AS source, 'light' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE light IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(light, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE light IS NOT NULL AND NOT (regexp_replace(light, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(light, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(light, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crashes' AS source, 'agglomeration' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE agglomeration IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(agglomeration, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE agglomeration IS NOT NULL AND NOT (regexp_replace(agglomeration, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(agglomeration, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(agglomeration, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crashes' AS source, 'intersection' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE intersection IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(intersection, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE intersection IS NOT NULL AND NOT (regexp_replace(intersection, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(intersection, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(intersection, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crashes' AS source, 'weather' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE weather IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(weather, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE weather IS NOT NULL AND NOT (regexp_replace(weather, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(weather, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(weather, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crashes' AS source, 'collision_type' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE collision_type IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(collision_type, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE collision_type IS NOT NULL AND NOT (regexp_replace(collision_type, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(collision_type, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(collision_type, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crashes
UNION ALL
SELECT 'crash_places' AS source, 'road_category' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE road_category IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(road_category, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE road_category IS NOT NULL AND NOT (regexp_replace(road_category, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(road_category, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(road_category, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'traffic_regime' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE traffic_regime IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(traffic_regime, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE traffic_regime IS NOT NULL AND NOT (regexp_replace(traffic_regime, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(traffic_regime, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(traffic_regime, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'lane_count' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE lane_count IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(lane_count, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE lane_count IS NOT NULL AND NOT (regexp_replace(translate(lane_count, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(lane_count, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(lane_count, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'cycle_lane' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE cycle_lane IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(cycle_lane, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE cycle_lane IS NOT NULL AND NOT (regexp_replace(translate(cycle_lane, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(cycle_lane, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(cycle_lane, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'longitudinal_profile' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE longitudinal_profile IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(longitudinal_profile, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE longitudinal_profile IS NOT NULL AND NOT (regexp_replace(translate(longitudinal_profile, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(longitudinal_profile, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(longitudinal_profile, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'upstream_marker' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE upstream_marker IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(upstream_marker, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE upstream_marker IS NOT NULL AND NOT (regexp_replace(translate(upstream_marker, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(upstream_marker, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(upstream_marker, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'upstream_distance' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE upstream_distance IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(upstream_distance, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE upstream_distance IS NOT NULL AND NOT (regexp_replace(translate(upstream_distance, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(upstream_distance, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(upstream_distance, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'plan_layout' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE plan_layout IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(plan_layout, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE plan_layout IS NOT NULL AND NOT (regexp_replace(translate(plan_layout, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(plan_layout, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(plan_layout, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'surface' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE surface IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(surface, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE surface IS NOT NULL AND NOT (regexp_replace(translate(surface, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(surface, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(surface, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'infrastructure' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE infrastructure IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(infrastructure, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE infrastructure IS NOT NULL AND NOT (regexp_replace(translate(infrastructure, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(infrastructure, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(infrastructure, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'situation' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE situation IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(situation, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE situation IS NOT NULL AND NOT (regexp_replace(translate(situation, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(situation, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(situation, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'crash_places' AS source, 'near_school' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE near_school IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(translate(near_school, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE near_school IS NOT NULL AND NOT (regexp_replace(translate(near_school, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(translate(near_school, '()', ''), '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(translate(near_school, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_places
UNION ALL
SELECT 'road_users' AS source, 'user_type' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE user_type IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(user_type, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE user_type IS NOT NULL AND NOT (regexp_replace(user_type, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(user_type, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(user_type, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'severity' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE severity IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(severity, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE severity IS NOT NULL AND NOT (regexp_replace(severity, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(severity, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(severity, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'gender' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE gender IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(gender, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE gender IS NOT NULL AND NOT (regexp_replace(gender, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(gender, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(gender, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'birth_year' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE birth_year IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(birth_year, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE birth_year IS NOT NULL AND NOT (regexp_replace(birth_year, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(birth_year, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(birth_year, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'equipment_1' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE equipment_1 IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(equipment_1, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE equipment_1 IS NOT NULL AND NOT (regexp_replace(equipment_1, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(equipment_1, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(equipment_1, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'equipment_2' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE equipment_2 IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(equipment_2, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE equipment_2 IS NOT NULL AND NOT (regexp_replace(equipment_2, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(equipment_2, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(equipment_2, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'equipment_3' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE equipment_3 IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(equipment_3, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE equipment_3 IS NOT NULL AND NOT (regexp_replace(equipment_3, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(equipment_3, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(equipment_3, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'pedestrian_location' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE pedestrian_location IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(pedestrian_location, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE pedestrian_location IS NOT NULL AND NOT (regexp_replace(pedestrian_location, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(pedestrian_location, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(pedestrian_location, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'pedestrian_action' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE pedestrian_action IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(pedestrian_action, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE pedestrian_action IS NOT NULL AND NOT ((CASE regexp_replace(pedestrian_action, '^[\s"]+|[\s"]+$', '', 'g') WHEN 'A' THEN '10' WHEN 'B' THEN '0' ELSE regexp_replace(pedestrian_action, '^[\s"]+|[\s"]+$', '', 'g') END) = '-1' OR (regexp_full_match((CASE regexp_replace(pedestrian_action, '^[\s"]+|[\s"]+$', '', 'g') WHEN 'A' THEN '10' WHEN 'B' THEN '0' ELSE regexp_replace(pedestrian_action, '^[\s"]+|[\s"]+$', '', 'g') END), '[+-]?[0-9]+') AND TRY_CAST((CASE regexp_replace(pedestrian_action, '^[\s"]+|[\s"]+$', '', 'g') WHEN 'A' THEN '10' WHEN 'B' THEN '0' ELSE regexp_replace(pedestrian_action, '^[\s"]+|[\s"]+$', '', 'g') END) AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'road_users' AS source, 'pedestrian_alone' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE pedestrian_alone IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(pedestrian_alone, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE pedestrian_alone IS NOT NULL AND NOT (regexp_replace(pedestrian_alone, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(pedestrian_alone, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(pedestrian_alone, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM road_users
UNION ALL
SELECT 'crash_vehicles' AS source, 'vehicle_type' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE vehicle_type IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(vehicle_type, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE vehicle_type IS NOT NULL AND NOT (regexp_replace(vehicle_type, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(vehicle_type, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(vehicle_type, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_vehicles
UNION ALL
SELECT 'crash_vehicles' AS source, 'fixed_obstacle' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE fixed_obstacle IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(fixed_obstacle, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE fixed_obstacle IS NOT NULL AND NOT (regexp_replace(fixed_obstacle, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(fixed_obstacle, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(fixed_obstacle, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_vehicles
UNION ALL
SELECT 'crash_vehicles' AS source, 'movable_obstacle' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE movable_obstacle IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(movable_obstacle, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE movable_obstacle IS NOT NULL AND NOT (regexp_replace(movable_obstacle, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(movable_obstacle, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(movable_obstacle, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_vehicles
UNION ALL
SELECT 'crash_vehicles' AS source, 'impact_point' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE impact_point IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(impact_point, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE impact_point IS NOT NULL AND NOT (regexp_replace(impact_point, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(impact_point, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(impact_point, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_vehicles
UNION ALL
SELECT 'crash_vehicles' AS source, 'maneuver' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE maneuver IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(maneuver, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE maneuver IS NOT NULL AND NOT (regexp_replace(maneuver, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(maneuver, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(maneuver, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_vehicles
UNION ALL
SELECT 'crash_vehicles' AS source, 'motor' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE motor IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE regexp_replace(motor, '^[\s"]+|[\s"]+$', '', 'g') = '-1')::BIGINT AS unknown,
  count(*) FILTER (WHERE motor IS NOT NULL AND NOT (regexp_replace(motor, '^[\s"]+|[\s"]+$', '', 'g') = '-1' OR (regexp_full_match(regexp_replace(motor, '^[\s"]+|[\s"]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(motor, '^[\s"]+|[\s"]+$', '', 'g') AS INTEGER) IS NOT NULL)))::BIGINT AS invalid
FROM crash_vehicles
