SELECT accident_id, count(*)::BIGINT AS place_rows FROM distinct_places
GROUP BY accident_id HAVING count(*) >= 2
