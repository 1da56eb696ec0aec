SELECT pozo_id, fecha, count(*)::BIGINT AS copias,
       count(DISTINCT (petroleo_m3, gas_mm3, agua_m3))::BIGINT AS versiones,
       any_value(archivo) FILTER (WHERE rn = 1) AS archivo_ganador,
       any_value(petroleo_m3) FILTER (WHERE rn = 1) AS petroleo_ganador,
       max(petroleo_m3) FILTER (WHERE rn > 1) AS petroleo_max_descartado
FROM (SELECT *, row_number() OVER (PARTITION BY pozo_id, fecha ORDER BY prioridad NULLS LAST, fila NULLS LAST) AS rn
      FROM kept WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL)
GROUP BY pozo_id, fecha
HAVING count(DISTINCT (petroleo_m3, gas_mm3, agua_m3)) >= 2
