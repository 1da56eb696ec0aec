SELECT pozo_id, min(fecha) AS primer_mes, coalesce(strftime(min(fecha), '%Y-%m'), 'NaT') AS anio_mes_inicio,
       arg_min(empresa_grupo, prioridad * 1e12 + fila) FILTER (WHERE empresa_grupo IS NOT NULL) AS empresa_grupo,
       arg_min(yacimiento, prioridad * 1e12 + fila) FILTER (WHERE yacimiento IS NOT NULL) AS yacimiento
FROM fact WHERE pozo_id IS NOT NULL GROUP BY pozo_id
