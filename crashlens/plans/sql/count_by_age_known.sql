SELECT (year - birth_year)::INTEGER AS age, count(*)::BIGINT AS n FROM details WHERE user_type = 1 AND birth_year <> 0 GROUP BY 1
