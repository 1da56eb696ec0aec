SELECT anio, puesto::INTEGER AS puesto, yacimiento, boe, pozos
FROM (SELECT anio, yacimiento, sum(boe) AS boe, count(DISTINCT pozo_id)::BIGINT AS pozos,
             row_number() OVER (PARTITION BY anio ORDER BY sum(boe) DESC, yacimiento) AS puesto
      FROM fact WHERE yacimiento IS NOT NULL AND empresa_grupo IS NOT NULL AND anio IS NOT NULL
      GROUP BY anio, yacimiento)
WHERE puesto <= 5
