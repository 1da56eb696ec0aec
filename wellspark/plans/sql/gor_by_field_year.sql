SELECT yacimiento, anio, sum(gas_m3) AS gas_m3, sum(petroleo_m3) AS petroleo_m3,
       round_even(sum(gas_m3) / sum(petroleo_m3) * 10.0, 0) / 10.0 + 0.0 AS gor
FROM fact WHERE yacimiento IS NOT NULL AND anio IS NOT NULL AND petroleo_m3 > 0
GROUP BY yacimiento, anio
