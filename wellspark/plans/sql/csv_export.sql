SELECT linea::BIGINT AS linea, texto
FROM (
    SELECT 1 AS linea, chr(65279) || 'anio,empresa_grupo,boe,market_share_pct,anio_parcial' AS texto
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY anio, market_share_pct DESC NULLS LAST, empresa_grupo),
           concat_ws(',',
               anio::VARCHAR,
               CASE WHEN contains(empresa_grupo, ',') OR contains(empresa_grupo, '"')
                    THEN '"' || replace(empresa_grupo, '"', '""') || '"' ELSE empresa_grupo END,
               CASE WHEN boe = floor(boe) THEN printf('%.1f', boe) ELSE boe::VARCHAR END,
               coalesce(CASE WHEN market_share_pct = floor(market_share_pct) THEN printf('%.1f', market_share_pct)
                             ELSE market_share_pct::VARCHAR END, ''),
               CASE WHEN anio_parcial THEN 'True' ELSE 'False' END)
    FROM (
        SELECT s.anio, s.empresa_grupo, s.boe,
               CASE WHEN sum(s.boe) OVER (PARTITION BY s.anio) <> 0
                    THEN round_even(s.boe / sum(s.boe) OVER (PARTITION BY s.anio) * 100.0 * 100.0, 0) / 100.0 + 0.0
               END AS market_share_pct,
               m.meses < 10 AS anio_parcial
        FROM (SELECT anio, empresa_grupo, sum(boe) AS boe FROM fact
              WHERE anio IS NOT NULL AND empresa_grupo IS NOT NULL GROUP BY ALL) s
        JOIN (SELECT anio, count(DISTINCT anio_mes) AS meses FROM fact WHERE anio IS NOT NULL GROUP BY anio) m
          USING (anio)
    )
)
