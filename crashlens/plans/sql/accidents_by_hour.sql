SELECT hour, count(DISTINCT accident_id)::BIGINT AS n FROM details GROUP BY hour
