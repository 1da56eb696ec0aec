SELECT chequeo, n::BIGINT AS registros_afectados,
       CASE WHEN total > 0 THEN round_even(n / total * 100.0 * 1000.0, 0) / 1000.0 + 0.0 ELSE 0.0 END AS pct_del_total,
       severidad,
       CASE chequeo
            WHEN 'produccion_negativa' THEN 'Celdas de petróleo, gas o agua con volumen negativo'
            WHEN 'fecha_futura' THEN 'Registros con fecha posterior a la fecha de corte'
            WHEN 'fecha_invalida' THEN 'Registros cuyo período no pudo leerse como fecha'
            WHEN 'sin_empresa' THEN 'Registros sin operadora identificable'
            WHEN 'sin_pozo_id' THEN 'Registros sin identificador de pozo'
            WHEN 'water_cut_invalido' THEN 'Water cut fuera del rango 0-100%'
            WHEN 'salto_mensual_brusco' THEN 'Meses cuyo BOE total varía más de 50% respecto del mes anterior'
       END AS descripcion
FROM (
    SELECT 'produccion_negativa' AS chequeo, 'alta' AS severidad,
           count(*) FILTER (WHERE petroleo_m3 < 0) + count(*) FILTER (WHERE gas_mm3 < 0)
           + count(*) FILTER (WHERE agua_m3 < 0) AS n, count(*) AS total FROM fact
    UNION ALL SELECT 'fecha_futura', 'alta', count(*) FILTER (WHERE fecha > current_date), count(*) FROM fact
    UNION ALL SELECT 'fecha_invalida', 'media', count(*) FILTER (WHERE fecha IS NULL), count(*) FROM fact
    UNION ALL SELECT 'sin_empresa', 'media',
           count(*) FILTER (WHERE empresa IS NULL OR empresa IN ('', 'NAN', 'NONE')), count(*) FROM fact
    UNION ALL SELECT 'sin_pozo_id', 'alta', count(*) FILTER (WHERE pozo_id IS NULL), count(*) FROM fact
    UNION ALL SELECT 'water_cut_invalido', 'baja',
           count(*) FILTER (WHERE water_cut_pct < 0 OR water_cut_pct > 100), count(*) FROM fact
    UNION ALL SELECT 'salto_mensual_brusco', 'media',
           (SELECT count(*) FILTER (WHERE cambio > 0.5)
            FROM (SELECT CASE WHEN prev IS NULL THEN NULL
                              WHEN prev = 0 AND boe_total = 0 THEN NULL
                              WHEN prev = 0 THEN 'Infinity'::DOUBLE
                              ELSE abs(boe_total / prev - 1) END AS cambio
                  FROM (SELECT boe_total, lag(boe_total) OVER (ORDER BY anio_mes) AS prev
                        FROM (SELECT anio_mes, coalesce(sum(boe), 0.0) AS boe_total FROM fact GROUP BY anio_mes)))),
           (SELECT count(*) FROM fact)
)
