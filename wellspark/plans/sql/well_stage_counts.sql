SELECT empresa_grupo, etapa_pozo, count(*)::BIGINT AS filas, avg(petroleo_prom_m3) AS petroleo_prom_m3
FROM (
    SELECT pozo_id, empresa_grupo, yacimiento, avg(petroleo_m3) AS petroleo_prom_m3,
           CASE WHEN round_even(avg(water_cut_pct) * 10.0, 0) / 10.0 IS NULL THEN 'Sin datos'
                WHEN round_even(avg(water_cut_pct) * 10.0, 0) / 10.0 < 30 THEN 'Temprano (<30%)'
                WHEN round_even(avg(water_cut_pct) * 10.0, 0) / 10.0 < 60 THEN 'Intermedio (30-60%)'
                ELSE 'Maduro (>60%)' END AS etapa_pozo
    FROM fact
    WHERE petroleo_m3 > 0 AND pozo_id IS NOT NULL AND empresa_grupo IS NOT NULL AND yacimiento IS NOT NULL
    GROUP BY pozo_id, empresa_grupo, yacimiento
)
GROUP BY empresa_grupo, etapa_pozo
