SELECT pozo_id, fecha, petroleo_m3, gas_mm3, boe FROM fact
