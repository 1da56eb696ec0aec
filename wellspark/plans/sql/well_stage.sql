SELECT pozo_id, empresa_grupo, yacimiento,
       CAST(round_even(avg(water_cut_pct::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS water_cut_prom,
       CASE WHEN water_cut_prom IS NULL THEN 'Sin datos'
            WHEN water_cut_prom < 30 THEN 'Temprano (<30%)'
            WHEN water_cut_prom < 60 THEN 'Intermedio (30-60%)'
            ELSE 'Maduro (>60%)' END AS etapa_pozo
FROM fact
WHERE petroleo_m3 > 0 AND pozo_id IS NOT NULL AND empresa_grupo IS NOT NULL AND yacimiento IS NOT NULL
GROUP BY pozo_id, empresa_grupo, yacimiento
