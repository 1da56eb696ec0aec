SELECT anio_mes, empresa_grupo, sum(agua_m3) AS agua, sum(petroleo_m3 + agua_m3) AS liquido,
       CASE WHEN sum(petroleo_m3 + agua_m3) > 0
            THEN round_even(sum(agua_m3) / sum(petroleo_m3 + agua_m3) * 100.0 * 100.0, 0) / 100.0 + 0.0
       END AS water_cut_pct
FROM fact WHERE anio IS NOT NULL AND empresa_grupo IS NOT NULL AND agua_m3 IS NOT NULL
GROUP BY anio_mes, empresa_grupo
