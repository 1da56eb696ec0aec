SELECT (row_number() OVER (ORDER BY boe_acumulado DESC, pozo_id, empresa_grupo, yacimiento, formacion))::INTEGER AS rank, *
FROM (
    SELECT pozo_id, empresa_grupo, yacimiento, formacion,
           sum(petroleo_m3) AS petroleo_total_m3, sum(gas_mm3) AS gas_total_mm3,
           sum(boe) AS boe_acumulado, count(DISTINCT anio_mes)::BIGINT AS meses_activo,
           min(fecha) AS primer_mes, max(fecha) AS ultimo_mes
    FROM fact
    WHERE pozo_id IS NOT NULL AND empresa_grupo IS NOT NULL AND yacimiento IS NOT NULL
      AND formacion IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 200
