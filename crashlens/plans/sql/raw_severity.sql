SELECT accident_id, raw_severity FROM raw_severity
