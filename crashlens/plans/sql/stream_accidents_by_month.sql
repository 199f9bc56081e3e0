SELECT year, month, count(DISTINCT accident_id)::BIGINT AS n
FROM characteristics
WHERE TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day) AS DATE) IS NOT NULL
  AND epoch(received_at) - epoch(TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day) AS DATE)) <= 365 * 86400
GROUP BY year, month
