SELECT anio, count(DISTINCT anio_mes)::BIGINT AS meses, count(DISTINCT anio_mes) < 10 AS anio_parcial
FROM fact WHERE anio IS NOT NULL GROUP BY anio
