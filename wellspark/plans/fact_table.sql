-- The consolidated well-month fact table, written independently in DuckDB SQL
-- over the raw tables (prod_hist, prod_annual, prod_sigla, prod_free,
-- source_files, holding_rules registered as views). Tests compare the Spark
-- plans with it; analytical checks select from the `fact` CTE this defines.
WITH
hist AS (
    SELECT archivo, fila, cargado,
           CAST(idpozo AS VARCHAR) AS raw_id,
           CASE WHEN anio IS NOT NULL AND mes BETWEEN 1 AND 12 AND anio BETWEEN 1 AND 9999
                THEN make_date(anio, mes, 1) END AS fecha,
           empresa AS e, cuenca AS c, NULL::VARCHAR AS y, formacion AS f,
           sub_tipo_recurso AS t, provincia AS p,
           TRUE AS has_c, FALSE AS has_y, TRUE AS has_f, TRUE AS has_t, TRUE AS has_p,
           coalesce(CASE WHEN isnan(prod_pet) THEN 0 ELSE prod_pet END, 0) AS oil,
           coalesce(CASE WHEN isnan(prod_gas) THEN 0 ELSE prod_gas END, 0) AS gas,
           coalesce(CASE WHEN isnan(prod_agua) THEN 0 ELSE prod_agua END, 0) AS water,
           sigla, tef, areayacimiento, observaciones
    FROM prod_hist
),
free_text AS (
    SELECT 'annual' AS src, archivo, fila, cargado, id_pozo AS raw_id, periodo AS per,
           operadora AS e, cuenca AS c, campo AS y, formacion AS f, tiporecurso AS t, NULL AS p,
           TRUE AS has_c, TRUE AS has_y, TRUE AS has_f, TRUE AS has_t, FALSE AS has_p,
           produccion_petroleo AS oil_t, produccion_gas AS gas_t, produccion_agua AS water_t,
           TRUE AS has_w
    FROM prod_annual
    UNION ALL
    SELECT 'sigla', archivo, fila, cargado, sigla, anio_mes,
           empresa, cuenca, yac, NULL, tipo_recurso, NULL,
           TRUE, TRUE, FALSE, TRUE, FALSE,
           pet_m3, gas, agua, TRUE
    FROM prod_sigla
    UNION ALL
    SELECT 'free', archivo, fila, cargado, pozoid, fecha,
           empresa, NULL, NULL, formacion, NULL, NULL,
           FALSE, FALSE, TRUE, FALSE, FALSE,
           petroleo, gas_mm3, NULL, FALSE
    FROM prod_free
),
stripped AS (
    SELECT *, regexp_replace(per, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS per_s
    FROM free_text
),
file_layout AS (
    SELECT archivo, src,
           bool_and(coalesce(regexp_full_match(per_s, '[0-9]{6}'), FALSE)) AS all_six,
           bool_and(coalesce(regexp_full_match(per_s, '[0-9]{4}-[0-9]{2}'), FALSE)) AS all_ym
    FROM stripped GROUP BY archivo, src
),
parsed AS (
    SELECT s.*,
        CASE
          WHEN s.src = 'annual' AND l.all_six THEN
               CAST(try_strptime(s.per_s, '%Y%m') AS DATE)
          WHEN s.src = 'sigla' AND l.all_ym THEN
               CASE WHEN regexp_full_match(s.per_s, '[0-9]{4}-[0-9]{2}')
                    THEN CAST(try_strptime(s.per_s || '-01', '%Y-%m-%d') AS DATE) END
          ELSE coalesce(
               CASE WHEN regexp_full_match(s.per_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(s.per_s, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(s.per_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN CAST(try_strptime(s.per_s, '%Y-%m-%d %H:%M:%S') AS DATE) END,
               CASE WHEN regexp_full_match(s.per_s, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN CAST(try_strptime(s.per_s, '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(s.per_s, '[0-9]{6}')
                    THEN CAST(try_strptime(s.per_s, '%Y%m') AS DATE) END,
               CASE WHEN regexp_full_match(s.per_s, '[0-9]{4}-[0-9]{1,2}')
                    THEN CAST(try_strptime(s.per_s || '-01', '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(s.per_s, '[0-9]{4}/[0-9]{1,2}')
                    THEN CAST(try_strptime(s.per_s || '/01', '%Y/%m/%d') AS DATE) END)
        END AS fecha_raw
    FROM stripped s JOIN file_layout l USING (archivo, src)
),
text_rows AS (
    SELECT archivo, fila, cargado, raw_id, date_trunc('month', fecha_raw)::DATE AS fecha,
           e, c, y, f, t, p, has_c, has_y, has_f, has_t, has_p,
           CASE WHEN regexp_full_match(oil_t, '[\s\v\x{85}\p{Z}]*[+-]?[0-9]+(\.[0-9]+)?[\s\v\x{85}\p{Z}]*')
                THEN CAST(trim(regexp_replace(oil_t, '[\s\v\x{85}\p{Z}]', '', 'g')) AS DOUBLE) ELSE 0 END AS oil,
           CASE WHEN regexp_full_match(gas_t, '[\s\v\x{85}\p{Z}]*[+-]?[0-9]+(\.[0-9]+)?[\s\v\x{85}\p{Z}]*')
                THEN CAST(trim(regexp_replace(gas_t, '[\s\v\x{85}\p{Z}]', '', 'g')) AS DOUBLE) ELSE 0 END AS gas,
           CASE WHEN NOT has_w THEN NULL
                WHEN regexp_full_match(water_t, '[\s\v\x{85}\p{Z}]*[+-]?[0-9]+(\.[0-9]+)?[\s\v\x{85}\p{Z}]*')
                THEN CAST(trim(regexp_replace(water_t, '[\s\v\x{85}\p{Z}]', '', 'g')) AS DOUBLE) ELSE 0 END AS water,
           NULL::VARCHAR AS sigla, NULL::DOUBLE AS tef, NULL::VARCHAR AS areayacimiento,
           NULL::VARCHAR AS observaciones
    FROM parsed
),
all_rows AS (
    SELECT archivo, fila, cargado, raw_id, fecha, e, c, y, f, t, p,
           has_c, has_y, has_f, has_t, has_p, oil, gas, water,
           sigla, tef, areayacimiento, observaciones
    FROM hist
    UNION ALL
    SELECT * FROM text_rows
),
canonical AS (
    SELECT sf.prioridad, r.archivo, r.fila, r.cargado,
           CASE WHEN r.raw_id IS NULL
                     OR regexp_replace(r.raw_id, '[\s\v\x{85}\p{Z}]', '', 'g') = '' THEN NULL
                WHEN regexp_full_match(r.raw_id, '[\s\v\x{85}\p{Z}]*[0-9]+(\.0)?[\s\v\x{85}\p{Z}]*')
                THEN CAST(CAST(regexp_extract(r.raw_id, '([0-9]+)', 1) AS HUGEINT) AS VARCHAR)
                ELSE r.raw_id END AS pozo_id,
           r.fecha,
           upper(regexp_replace(coalesce(r.e, 'NAN'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS empresa,
           CASE WHEN r.has_c THEN upper(regexp_replace(coalesce(r.c, 'NAN'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) END AS cuenca,
           CASE WHEN r.has_y THEN upper(regexp_replace(coalesce(r.y, 'NAN'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) END AS yacimiento,
           CASE WHEN r.has_f THEN upper(regexp_replace(coalesce(r.f, 'NAN'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) END AS formacion,
           CASE WHEN r.has_t THEN upper(regexp_replace(coalesce(r.t, 'NAN'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) END AS tipo_recurso,
           CASE WHEN r.has_p THEN upper(regexp_replace(coalesce(r.p, 'NAN'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) END AS provincia,
           r.oil AS petroleo_m3, r.gas AS gas_mm3, r.water AS agua_m3,
           r.sigla, r.tef, r.areayacimiento, r.observaciones
    FROM all_rows r LEFT JOIN source_files sf USING (archivo)
),
kept AS (
    SELECT * FROM canonical
    WHERE (cuenca IS NULL OR coalesce(contains(cuenca, 'NEUQUIN'), FALSE))
      AND CASE
            WHEN formacion IS NOT NULL THEN
                 contains(formacion, 'VACA MUERTA')
                 OR (formacion IN ('NAN', '', 'NONE') AND coalesce(contains(tipo_recurso, 'NO CONVENCIONAL'), FALSE))
            WHEN tipo_recurso IS NOT NULL THEN contains(tipo_recurso, 'NO CONVENCIONAL')
            ELSE TRUE
          END
),
deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY pozo_id, fecha
                                     ORDER BY prioridad NULLS LAST, fila NULLS LAST) AS rn
        FROM kept)
    WHERE rn = 1
),
holding_match AS (
    SELECT d.empresa, arg_min(h.holding, h.rule_order * 1000000 + h.pattern_id) AS holding
    FROM (SELECT DISTINCT empresa FROM deduped) d
    JOIN holding_rules h ON contains(d.empresa, h.pattern)
    GROUP BY d.empresa
),
fact AS (
    SELECT d.pozo_id, d.fecha, d.archivo, d.empresa,
           coalesce(m.holding,
                    CASE WHEN regexp_extract(d.empresa, '[^\s\v\x{85}\p{Z}]+') = '' THEN 'Otra'
                         ELSE upper(substr(regexp_extract(d.empresa, '[^\s\v\x{85}\p{Z}]+'), 1, 1))
                              || lower(substr(regexp_extract(d.empresa, '[^\s\v\x{85}\p{Z}]+'), 2)) END
           ) AS empresa_grupo,
           d.cuenca, d.yacimiento, d.formacion, d.tipo_recurso, d.provincia,
           d.petroleo_m3, d.gas_mm3, d.agua_m3,
           year(d.fecha)::INTEGER AS anio, month(d.fecha)::INTEGER AS mes,
           coalesce(strftime(d.fecha, '%Y-%m'), 'NaT') AS anio_mes,
           round_even(d.petroleo_m3 * 6.29::DOUBLE + d.gas_mm3 * 5886.0::DOUBLE, 0) + 0.0 AS boe,
           d.gas_mm3 * 1000.0::DOUBLE AS gas_m3,
           CASE WHEN d.petroleo_m3 + d.agua_m3 > 0
                THEN round_even(d.agua_m3 / (d.petroleo_m3 + d.agua_m3) * 100.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0
           END AS water_cut_pct,
           CASE WHEN d.petroleo_m3 > 0
                THEN round_even(d.gas_mm3 * 1000.0::DOUBLE / d.petroleo_m3 * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0
           END AS gor,
           d.sigla, d.tef, d.areayacimiento, d.observaciones,
           d.prioridad, d.fila, d.cargado
    FROM deduped d LEFT JOIN holding_match m USING (empresa)
)
