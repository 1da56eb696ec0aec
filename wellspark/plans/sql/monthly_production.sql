SELECT anio_mes, anio, mes, empresa_grupo,
       CAST(round_even(sum(petroleo_m3::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS petroleo_m3,
       CAST(round_even(sum(gas_mm3::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS gas_mm3,
       coalesce(sum(agua_m3), 0.0) AS agua_m3,
       CAST(round_even(sum(boe::DECIMAL(38,10)), 1) AS DOUBLE) + 0.0 AS boe,
       count(DISTINCT pozo_id)::BIGINT AS pozos_activos
FROM fact
WHERE anio IS NOT NULL AND mes IS NOT NULL AND empresa_grupo IS NOT NULL
GROUP BY ALL
