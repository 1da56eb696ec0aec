SELECT archivo, fila, petroleo_m3, gas_mm3, agua_m3 FROM canonical
