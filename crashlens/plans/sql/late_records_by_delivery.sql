WITH delays AS (
  SELECT delivery_id, accident_id, max(epoch_us(delivered_at) - epoch_us(
    CASE WHEN year >= 1 AND hour BETWEEN 0 AND 23
      THEN TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day) AS DATE) + to_hours(hour) END)) AS delay
  FROM delivered_characteristics GROUP BY delivery_id, accident_id
)
SELECT delivery_id, count(*)::BIGINT AS accidents,
  count(*) FILTER (WHERE delay > 365 * 86400000000)::BIGINT AS late,
  quantile_disc(floor(delay / 86400000000)::BIGINT, 0.5) AS median_delay_days,
  max(floor(delay / 86400000000))::BIGINT AS max_delay_days
FROM delays GROUP BY delivery_id
