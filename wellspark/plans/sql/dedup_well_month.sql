SELECT prioridad, archivo, fila, pozo_id, fecha, empresa, cuenca, yacimiento, formacion,
       tipo_recurso, provincia, petroleo_m3, gas_mm3, agua_m3
FROM deduped
