SELECT count(*) FILTER (WHERE fecha IS NULL)::BIGINT AS invalidas FROM fact
