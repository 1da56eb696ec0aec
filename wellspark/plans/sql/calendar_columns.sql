SELECT pozo_id, fecha, anio, mes, anio_mes FROM fact
