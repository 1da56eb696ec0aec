SELECT archivo, year(fecha)::INTEGER AS anio, count(*)::BIGINT AS filas,
       max(dias)::BIGINT AS dias_max, count(*) FILTER (WHERE dias > 60)::BIGINT AS tardias
FROM (SELECT archivo, fecha,
             floor((epoch(cargado) - epoch(CAST((fecha + INTERVAL 1 MONTH)::DATE AS TIMESTAMP))) / 86400.0) AS dias
      FROM canonical WHERE fecha IS NOT NULL)
GROUP BY archivo, year(fecha)
