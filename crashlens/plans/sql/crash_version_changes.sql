WITH v AS (
  SELECT DISTINCT * FROM characteristics
), paired AS (
  SELECT *,
    lag(received_at) OVER w AS earlier_received_at,
    lag(day) OVER w AS e_day, lag(month) OVER w AS e_month, lag(year) OVER w AS e_year,
    lag(hour) OVER w AS e_hour, lag(light) OVER w AS e_light,
    lag(agglomeration) OVER w AS e_agglomeration, lag(intersection) OVER w AS e_intersection,
    lag(weather) OVER w AS e_weather, lag(collision_type) OVER w AS e_collision_type
  FROM v WINDOW w AS (PARTITION BY accident_id ORDER BY received_at)
)
SELECT accident_id, earlier_received_at, received_at AS later_received_at,
  list_filter([
    CASE WHEN e_day IS DISTINCT FROM day THEN 'day' END,
    CASE WHEN e_month IS DISTINCT FROM month THEN 'month' END,
    CASE WHEN e_year IS DISTINCT FROM year THEN 'year' END,
    CASE WHEN e_hour IS DISTINCT FROM hour THEN 'hour' END,
    CASE WHEN e_light IS DISTINCT FROM light THEN 'light' END,
    CASE WHEN e_agglomeration IS DISTINCT FROM agglomeration THEN 'agglomeration' END,
    CASE WHEN e_intersection IS DISTINCT FROM intersection THEN 'intersection' END,
    CASE WHEN e_weather IS DISTINCT FROM weather THEN 'weather' END,
    CASE WHEN e_collision_type IS DISTINCT FROM collision_type THEN 'collision_type' END
  ], lambda x: x IS NOT NULL) AS changed
FROM paired WHERE earlier_received_at IS NOT NULL
