SELECT pozo_id, fecha, petroleo_m3, agua_m3, water_cut_pct FROM fact
