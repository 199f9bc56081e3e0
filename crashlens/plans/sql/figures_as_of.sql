WITH states AS (SELECT DISTINCT year(received_at)::INTEGER AS as_of_year FROM crashes),
kept AS (
  SELECT as_of_year, accident_id, arg_max(c.year, received_at) AS year
  FROM states JOIN characteristics c ON received_at < make_timestamp(as_of_year + 1, 1, 1, 0, 0, 0)
  GROUP BY as_of_year, accident_id
),
known AS (
  SELECT as_of_year, accident_id, count(*) AS persons, count(*) FILTER (severity = 4) AS killed
  FROM states JOIN persons ON received_at < make_timestamp(as_of_year + 1, 1, 1, 0, 0, 0)
  GROUP BY as_of_year, accident_id
)
SELECT as_of_year, year, count(*) AS accidents, coalesce(sum(persons), 0)::BIGINT AS persons, coalesce(sum(killed), 0)::BIGINT AS killed
FROM kept LEFT JOIN known USING (as_of_year, accident_id) GROUP BY as_of_year, year
