SELECT pozo_id, (prev + INTERVAL 1 MONTH)::DATE AS desde, (fecha - INTERVAL 1 MONTH)::DATE AS hasta,
       gap::INTEGER AS meses
FROM (SELECT pozo_id, fecha, prev,
             (year(fecha) - year(prev)) * 12 + month(fecha) - month(prev) - 1 AS gap
      FROM (SELECT pozo_id, fecha, lag(fecha) OVER (PARTITION BY pozo_id ORDER BY fecha) AS prev
            FROM (SELECT DISTINCT pozo_id, fecha FROM fact WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL)))
WHERE gap > 0
