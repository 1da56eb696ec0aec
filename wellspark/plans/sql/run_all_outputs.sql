SELECT tabla, TRUE AS ok, filas::BIGINT AS filas, NULL::VARCHAR AS error
FROM (
    SELECT 'fact_table' AS tabla, (SELECT count(*) FROM fact) AS filas
    UNION ALL SELECT 'monthly_production',
        (SELECT count(*) FROM (SELECT DISTINCT anio_mes, empresa_grupo FROM fact
                               WHERE anio IS NOT NULL AND mes IS NOT NULL AND empresa_grupo IS NOT NULL))
    UNION ALL SELECT 'field_production',
        (SELECT count(*) FROM (SELECT DISTINCT yacimiento, empresa_grupo, anio FROM fact
                               WHERE yacimiento IS NOT NULL AND empresa_grupo IS NOT NULL AND anio IS NOT NULL))
    UNION ALL SELECT 'top_wells',
        (SELECT least(200, count(*)) FROM (SELECT DISTINCT pozo_id, empresa_grupo, yacimiento, formacion FROM fact
                                            WHERE pozo_id IS NOT NULL AND empresa_grupo IS NOT NULL
                                              AND yacimiento IS NOT NULL AND formacion IS NOT NULL))
    UNION ALL SELECT 'well_efficiency',
        (SELECT count(*) FROM (SELECT DISTINCT pozo_id, empresa_grupo, yacimiento FROM fact
                               WHERE petroleo_m3 > 0 AND pozo_id IS NOT NULL AND empresa_grupo IS NOT NULL
                                 AND yacimiento IS NOT NULL))
    UNION ALL SELECT 'market_share',
        (SELECT count(*) FROM (SELECT DISTINCT anio, empresa_grupo FROM fact
                               WHERE anio IS NOT NULL AND empresa_grupo IS NOT NULL))
    UNION ALL SELECT 'new_wells',
        (SELECT count(*) FROM (
            SELECT DISTINCT anio_mes_inicio, empresa_grupo FROM (
                SELECT coalesce(strftime(min(fecha), '%Y-%m'), 'NaT') AS anio_mes_inicio,
                       arg_min(empresa_grupo, prioridad * 1e12 + fila) FILTER (WHERE empresa_grupo IS NOT NULL) AS empresa_grupo
                FROM fact WHERE pozo_id IS NOT NULL GROUP BY pozo_id)
            WHERE empresa_grupo IS NOT NULL))
    UNION ALL SELECT 'cohort_decline_curves',
        (SELECT count(*) FROM (
            SELECT cohorte, mes_vida
            FROM (SELECT pozo_id, year(f0) AS cohorte,
                         (year(fecha) - year(f0)) * 12 + month(fecha) - month(f0) AS mes_vida
                  FROM (SELECT *, min(fecha) OVER (PARTITION BY pozo_id) AS f0 FROM fact
                        WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL))
            WHERE mes_vida <= 120 GROUP BY cohorte, mes_vida HAVING count(DISTINCT pozo_id) >= 5))
    UNION ALL SELECT 'data_quality_report', 7
)
