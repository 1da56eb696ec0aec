SELECT archivo, pozo_id, fecha, version::INTEGER AS version, cargado, delta_petroleo
FROM (
    SELECT *, row_number() OVER (PARTITION BY archivo, pozo_id, fecha ORDER BY cargado, fila) AS version
    FROM (
        SELECT archivo, pozo_id, fecha, cargado, fila, petroleo_m3,
               petroleo_m3 - lag(petroleo_m3) OVER k AS delta_petroleo,
               lag(petroleo_m3) OVER k IS NULL OR lag(petroleo_m3) OVER k <> petroleo_m3
                 OR lag(gas_mm3) OVER k <> gas_mm3
                 OR (lag(agua_m3) OVER k IS DISTINCT FROM agua_m3) AS changed
        FROM (SELECT DISTINCT archivo, pozo_id, fecha, cargado, fila, petroleo_m3, gas_mm3, agua_m3
              FROM canonical WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL)
        WINDOW k AS (PARTITION BY archivo, pozo_id, fecha ORDER BY cargado, fila)
    )
    WHERE changed
)
WHERE version >= 2
