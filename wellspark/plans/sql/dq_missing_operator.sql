SELECT count(*) FILTER (WHERE empresa IS NULL OR empresa IN ('', 'NAN', 'NONE'))::BIGINT AS sin_empresa FROM fact
