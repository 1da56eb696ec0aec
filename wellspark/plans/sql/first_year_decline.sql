SELECT pozo_id, cohorte, p0 AS petroleo_0, p12 AS petroleo_12,
       round_even((1.0 - p12 / p0) * 100.0 * 100.0, 0) / 100.0 + 0.0 AS declinacion_pct
FROM (SELECT pozo_id, cohorte, max(petroleo_m3) FILTER (WHERE mes_vida = 0) AS p0,
             max(petroleo_m3) FILTER (WHERE mes_vida = 12) AS p12
      FROM (SELECT *, year(f0)::INTEGER AS cohorte, ((year(fecha) - year(f0)) * 12 + month(fecha) - month(f0))::INTEGER AS mes_vida FROM (SELECT *, min(fecha) OVER (PARTITION BY pozo_id) AS f0 FROM fact WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL)) GROUP BY pozo_id, cohorte)
WHERE p0 > 0 AND p12 IS NOT NULL
