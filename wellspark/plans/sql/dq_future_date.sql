SELECT count(*) FILTER (WHERE fecha > current_date)::BIGINT AS futuras FROM fact
