SELECT (count(*) FILTER (WHERE petroleo_m3 < 0) + count(*) FILTER (WHERE gas_mm3 < 0)
        + count(*) FILTER (WHERE agua_m3 < 0))::BIGINT AS negativos
FROM fact
