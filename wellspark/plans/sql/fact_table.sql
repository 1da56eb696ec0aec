SELECT pozo_id, fecha, archivo, empresa, empresa_grupo, cuenca, yacimiento, formacion,
       tipo_recurso, provincia, petroleo_m3, gas_mm3, agua_m3, anio, mes, anio_mes, boe, gas_m3,
       water_cut_pct, gor, sigla, tef, areayacimiento, observaciones
FROM fact
