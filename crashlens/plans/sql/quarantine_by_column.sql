SELECT source, column_name, count(*)::BIGINT AS rows
FROM (
  SELECT 'crashes' AS source, unnest(list_filter([
      CASE WHEN day IS NULL THEN 'day' END, CASE WHEN month IS NULL THEN 'month' END,
      CASE WHEN year IS NULL THEN 'year' END, CASE WHEN hour IS NULL THEN 'time_of_day' END,
      CASE WHEN light IS NULL THEN 'light' END, CASE WHEN agglomeration IS NULL THEN 'agglomeration' END,
      CASE WHEN intersection IS NULL THEN 'intersection' END, CASE WHEN weather IS NULL THEN 'weather' END,
      CASE WHEN collision_type IS NULL THEN 'collision_type' END], lambda x: x IS NOT NULL)) AS column_name
  FROM typed_characteristics
  UNION ALL
  SELECT 'crash_places', unnest(list_filter([
      CASE WHEN road_category IS NULL THEN 'road_category' END,
      CASE WHEN traffic_regime IS NULL THEN 'traffic_regime' END,
      CASE WHEN lane_count IS NULL THEN 'lane_count' END, CASE WHEN cycle_lane IS NULL THEN 'cycle_lane' END,
      CASE WHEN longitudinal_profile IS NULL THEN 'longitudinal_profile' END,
      CASE WHEN upstream_marker IS NULL THEN 'upstream_marker' END,
      CASE WHEN upstream_distance IS NULL THEN 'upstream_distance' END,
      CASE WHEN plan_layout IS NULL THEN 'plan_layout' END, CASE WHEN surface IS NULL THEN 'surface' END,
      CASE WHEN infrastructure IS NULL THEN 'infrastructure' END,
      CASE WHEN situation IS NULL THEN 'situation' END, CASE WHEN near_school IS NULL THEN 'near_school' END],
      lambda x: x IS NOT NULL))
  FROM typed_places
  UNION ALL
  SELECT 'road_users', unnest(list_filter([
      CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END, CASE WHEN user_type IS NULL THEN 'user_type' END,
      CASE WHEN severity IS NULL THEN 'severity' END, CASE WHEN gender IS NULL THEN 'gender' END,
      CASE WHEN birth_year IS NULL THEN 'birth_year' END, CASE WHEN equipment_1 IS NULL THEN 'equipment_1' END,
      CASE WHEN equipment_2 IS NULL THEN 'equipment_2' END, CASE WHEN equipment_3 IS NULL THEN 'equipment_3' END,
      CASE WHEN pedestrian_location IS NULL THEN 'pedestrian_location' END,
      CASE WHEN pedestrian_action IS NULL THEN 'pedestrian_action' END,
      CASE WHEN pedestrian_alone IS NULL THEN 'pedestrian_alone' END], lambda x: x IS NOT NULL))
  FROM typed_persons
  UNION ALL
  SELECT 'crash_vehicles', unnest(list_filter([
      CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END, CASE WHEN vehicle_type IS NULL THEN 'vehicle_type' END,
      CASE WHEN fixed_obstacle IS NULL THEN 'fixed_obstacle' END,
      CASE WHEN movable_obstacle IS NULL THEN 'movable_obstacle' END,
      CASE WHEN impact_point IS NULL THEN 'impact_point' END, CASE WHEN maneuver IS NULL THEN 'maneuver' END,
      CASE WHEN motor IS NULL THEN 'motor' END], lambda x: x IS NOT NULL))
  FROM typed_vehicles
)
GROUP BY source, column_name
