SELECT anio, count(*)::BIGINT AS holdings,
       arg_min(empresa_grupo, (-boe, empresa_grupo)) AS lider,
       max(boe) / any_value(total) * 100.0 AS lider_pct,
       sum((boe / total * 100.0) * (boe / total * 100.0)) AS hhi
FROM (SELECT *, sum(boe) OVER (PARTITION BY anio) AS total FROM (SELECT s.anio, s.empresa_grupo, s.boe, CASE WHEN sum(s.boe) OVER (PARTITION BY s.anio) <> 0 THEN round_even(s.boe / sum(s.boe) OVER (PARTITION BY s.anio) * 100.0 * 100.0, 0) / 100.0 + 0.0 END AS market_share_pct, m.meses < 10 AS anio_parcial FROM (SELECT anio, empresa_grupo, sum(boe) AS boe FROM fact WHERE anio IS NOT NULL AND empresa_grupo IS NOT NULL GROUP BY ALL) s JOIN (SELECT anio, count(DISTINCT anio_mes) AS meses FROM fact WHERE anio IS NOT NULL GROUP BY anio) m USING (anio)))
WHERE total > 0
GROUP BY anio
