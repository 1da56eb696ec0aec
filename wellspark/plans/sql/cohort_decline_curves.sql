SELECT cohorte, mes_vida, count(DISTINCT pozo_id)::BIGINT AS pozos_en_muestra,
       CAST(round_even(avg(petroleo_m3::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS petroleo_prom_m3,
       CAST(round_even(avg(gas_mm3::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS gas_prom_mm3,
       CAST(round_even(avg(boe::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS boe_prom
FROM (SELECT *, year(f0)::INTEGER AS cohorte,
             ((year(fecha) - year(f0)) * 12 + month(fecha) - month(f0))::INTEGER AS mes_vida
      FROM (SELECT *, min(fecha) OVER (PARTITION BY pozo_id) AS f0 FROM fact
            WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL))
WHERE mes_vida <= 120
GROUP BY cohorte, mes_vida
HAVING count(DISTINCT pozo_id) >= 5
