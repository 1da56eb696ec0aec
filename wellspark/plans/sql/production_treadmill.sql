, aged AS (
    SELECT f.fecha, f.boe, f.fecha >= s.f0 + INTERVAL 12 MONTH AS old
    FROM fact f JOIN (SELECT pozo_id, min(fecha) AS f0 FROM fact GROUP BY pozo_id) s USING (pozo_id)
    WHERE f.fecha IS NOT NULL
), months AS (
    SELECT fecha, sum(boe) AS boe, coalesce(sum(boe) FILTER (WHERE old), 0) AS base, coalesce(sum(boe) FILTER (WHERE NOT old), 0) AS nuevo
    FROM aged GROUP BY fecha
)
SELECT m.fecha, m.boe, b.boe AS boe_anterior, m.base AS boe_base, m.nuevo AS boe_nuevo,
       CASE WHEN b.boe > 0 THEN (1 - m.base / b.boe) * 100 END AS declinacion_base_pct
FROM months m LEFT JOIN months b ON b.fecha = m.fecha - INTERVAL 1 YEAR
