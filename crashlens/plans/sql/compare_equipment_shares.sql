WITH any_eq AS (SELECT severity, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM persons WHERE equipment_1 > 0 OR equipment_2 > 0 OR equipment_3 > 0 GROUP BY severity),
first_eq AS (SELECT severity, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM persons WHERE equipment_1 > 0 GROUP BY severity),
any_none AS (SELECT severity, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM persons WHERE equipment_1 = 0 AND equipment_2 = 0 AND equipment_3 = 0 GROUP BY severity),
first_none AS (SELECT severity, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM persons WHERE equipment_1 = 0 GROUP BY severity),
sev AS (SELECT severity FROM any_eq UNION SELECT severity FROM first_eq
        UNION SELECT severity FROM any_none UNION SELECT severity FROM first_none)
SELECT sev.severity, a.pct AS pct_equipped_any, f.pct AS pct_equipped_first,
  n.pct AS pct_unequipped_all, fn.pct AS pct_unequipped_first
FROM sev
LEFT JOIN any_eq a ON a.severity = sev.severity
LEFT JOIN first_eq f ON f.severity = sev.severity
LEFT JOIN any_none n ON n.severity = sev.severity
LEFT JOIN first_none fn ON fn.severity = sev.severity
