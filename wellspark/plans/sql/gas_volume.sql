SELECT pozo_id, fecha, gas_mm3, gas_m3 FROM fact
