WITH timed AS (
  SELECT year, month, received_at,
    CASE WHEN hour BETWEEN 0 AND 23
      THEN TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day) AS DATE) + to_hours(hour) END AS accident_time
  FROM latest
)
SELECT year, month, count(*)::BIGINT AS accidents,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(accident_time) > 365 * 86400000000)::BIGINT AS late,
  max(floor((epoch_us(received_at) - epoch_us(accident_time)) / 86400000000))::BIGINT AS max_delay_days
FROM timed GROUP BY year, month
