SELECT archivo, fila, fecha FROM canonical
