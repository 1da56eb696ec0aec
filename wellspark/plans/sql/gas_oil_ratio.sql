SELECT pozo_id, fecha, gas_m3, petroleo_m3, gor FROM fact
