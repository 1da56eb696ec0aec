SELECT a.anio, a.empresa_grupo, a.boe, b.boe AS boe_anterior,
       CASE WHEN b.boe <> 0 THEN round_even((a.boe / b.boe - 1) * 100.0 * 100.0, 0) / 100.0 + 0.0 END AS variacion_pct,
       a.anio_parcial
FROM (SELECT s.anio, s.empresa_grupo, s.boe, CASE WHEN sum(s.boe) OVER (PARTITION BY s.anio) <> 0 THEN round_even(s.boe / sum(s.boe) OVER (PARTITION BY s.anio) * 100.0 * 100.0, 0) / 100.0 + 0.0 END AS market_share_pct, m.meses < 10 AS anio_parcial FROM (SELECT anio, empresa_grupo, sum(boe) AS boe FROM fact WHERE anio IS NOT NULL AND empresa_grupo IS NOT NULL GROUP BY ALL) s JOIN (SELECT anio, count(DISTINCT anio_mes) AS meses FROM fact WHERE anio IS NOT NULL GROUP BY anio) m USING (anio)) a LEFT JOIN (SELECT s.anio, s.empresa_grupo, s.boe, CASE WHEN sum(s.boe) OVER (PARTITION BY s.anio) <> 0 THEN round_even(s.boe / sum(s.boe) OVER (PARTITION BY s.anio) * 100.0 * 100.0, 0) / 100.0 + 0.0 END AS market_share_pct, m.meses < 10 AS anio_parcial FROM (SELECT anio, empresa_grupo, sum(boe) AS boe FROM fact WHERE anio IS NOT NULL AND empresa_grupo IS NOT NULL GROUP BY ALL) s JOIN (SELECT anio, count(DISTINCT anio_mes) AS meses FROM fact WHERE anio IS NOT NULL GROUP BY anio) m USING (anio)) b ON b.anio = a.anio - 1 AND b.empresa_grupo = a.empresa_grupo
