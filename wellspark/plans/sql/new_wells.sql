SELECT anio_mes_inicio, empresa_grupo, count(*)::BIGINT AS pozos_nuevos
FROM (
    SELECT pozo_id, coalesce(strftime(min(fecha), '%Y-%m'), 'NaT') AS anio_mes_inicio,
           arg_min(empresa_grupo, prioridad * 1e12 + fila) FILTER (WHERE empresa_grupo IS NOT NULL) AS empresa_grupo
    FROM fact WHERE pozo_id IS NOT NULL GROUP BY pozo_id
)
WHERE empresa_grupo IS NOT NULL
GROUP BY ALL
