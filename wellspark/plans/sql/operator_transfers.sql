SELECT pozo_id, fecha, prev AS desde_grupo, empresa_grupo AS hacia_grupo
FROM (SELECT pozo_id, fecha, empresa_grupo,
             lag(empresa_grupo) OVER (PARTITION BY pozo_id ORDER BY fecha) AS prev
      FROM fact WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL AND empresa_grupo IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> empresa_grupo
