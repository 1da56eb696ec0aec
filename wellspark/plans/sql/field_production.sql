SELECT yacimiento, empresa_grupo, anio, sum(petroleo_m3) AS petroleo_m3, sum(gas_mm3) AS gas_mm3,
       sum(boe) AS boe, count(DISTINCT pozo_id)::BIGINT AS pozos
FROM fact
WHERE yacimiento IS NOT NULL AND empresa_grupo IS NOT NULL AND anio IS NOT NULL
GROUP BY ALL
