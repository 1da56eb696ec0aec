SELECT pozo_id, empresa_grupo, yacimiento,
       CAST(round_even(avg(water_cut_pct::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS water_cut_prom,
       sum(agua_m3) FILTER (WHERE water_cut_pct IS NOT NULL)
         / sum(petroleo_m3 + agua_m3) FILTER (WHERE water_cut_pct IS NOT NULL) * 100 AS water_cut_vol,
       CAST(round_even(avg(gor::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS gor_prom,
       sum(gas_m3) / sum(petroleo_m3) AS gor_vol
FROM fact
WHERE petroleo_m3 > 0 AND pozo_id IS NOT NULL AND empresa_grupo IS NOT NULL AND yacimiento IS NOT NULL
GROUP BY pozo_id, empresa_grupo, yacimiento
