SELECT pozo_id, cohorte, max(petroleo_m3) AS petroleo_pico,
       arg_min(mes_vida, (-petroleo_m3, mes_vida))::INTEGER AS mes_pico
FROM (SELECT *, year(f0)::INTEGER AS cohorte, ((year(fecha) - year(f0)) * 12 + month(fecha) - month(f0))::INTEGER AS mes_vida FROM (SELECT *, min(fecha) OVER (PARTITION BY pozo_id) AS f0 FROM fact WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL))
WHERE mes_vida <= 11
GROUP BY pozo_id, cohorte
