SELECT archivo, fila, empresa, cuenca, yacimiento, formacion, tipo_recurso, provincia FROM canonical
