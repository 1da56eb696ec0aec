SELECT count(*) FILTER (WHERE pozo_id IS NULL)::BIGINT AS sin_pozo FROM fact
