SELECT cohorte, mes_vida, count(DISTINCT pozo_id)::BIGINT AS pozos,
       CAST(round_even(avg(boe_acum::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS boe_acum_prom
FROM (SELECT pozo_id, cohorte, mes_vida,
             sum(boe) OVER (PARTITION BY pozo_id ORDER BY fecha ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS boe_acum
      FROM (SELECT *, year(f0)::INTEGER AS cohorte, ((year(fecha) - year(f0)) * 12 + month(fecha) - month(f0))::INTEGER AS mes_vida FROM (SELECT *, min(fecha) OVER (PARTITION BY pozo_id) AS f0 FROM fact WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL)))
WHERE mes_vida <= 120
GROUP BY cohorte, mes_vida
HAVING count(DISTINCT pozo_id) >= 5
