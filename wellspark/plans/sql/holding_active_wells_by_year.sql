SELECT anio, empresa_grupo, count(DISTINCT pozo_id)::BIGINT AS pozos,
       count(DISTINCT pozo_id) FILTER (WHERE petroleo_m3 > 0)::BIGINT AS pozos_con_petroleo,
       sum(boe) / count(DISTINCT pozo_id) AS boe_por_pozo
FROM fact WHERE anio IS NOT NULL AND empresa_grupo IS NOT NULL AND pozo_id IS NOT NULL
GROUP BY anio, empresa_grupo
