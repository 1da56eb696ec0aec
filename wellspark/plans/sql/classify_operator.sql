SELECT c.empresa,
       coalesce(m.holding,
                CASE WHEN regexp_extract(c.empresa, '[^\s\v\x{85}\p{Z}]+') = '' THEN 'Otra'
                     ELSE upper(substr(regexp_extract(c.empresa, '[^\s\v\x{85}\p{Z}]+'), 1, 1))
                          || lower(substr(regexp_extract(c.empresa, '[^\s\v\x{85}\p{Z}]+'), 2)) END
       ) AS empresa_grupo
FROM (SELECT DISTINCT empresa FROM canonical WHERE empresa IS NOT NULL) c
LEFT JOIN (
    SELECT d.empresa, arg_min(h.holding, h.rule_order * 1000000 + h.pattern_id) AS holding
    FROM (SELECT DISTINCT empresa FROM canonical) d
    JOIN holding_rules h ON contains(d.empresa, h.pattern)
    GROUP BY d.empresa
) m USING (empresa)
