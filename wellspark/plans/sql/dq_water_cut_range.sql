SELECT count(*) FILTER (WHERE water_cut_pct < 0 OR water_cut_pct > 100)::BIGINT AS fuera_de_rango FROM fact
