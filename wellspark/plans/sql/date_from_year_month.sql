SELECT archivo, fila, fecha FROM canonical WHERE archivo IN (SELECT DISTINCT archivo FROM prod_hist)
