SELECT count(*) FILTER (WHERE cambio > 0.5)::BIGINT AS saltos
FROM (SELECT CASE WHEN prev IS NULL THEN NULL
                  WHEN prev = 0 AND boe_total = 0 THEN NULL
                  WHEN prev = 0 THEN 'Infinity'::DOUBLE
                  ELSE abs(boe_total / prev - 1) END AS cambio
      FROM (SELECT boe_total, lag(boe_total) OVER (ORDER BY anio_mes) AS prev
            FROM (SELECT anio_mes, coalesce(sum(boe), 0.0) AS boe_total FROM fact GROUP BY anio_mes)))
