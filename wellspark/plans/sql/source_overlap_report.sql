SELECT k.archivo, d.archivo AS ganador, count(*)::BIGINT AS filas
FROM kept k JOIN deduped d
  ON k.pozo_id IS NOT DISTINCT FROM d.pozo_id AND k.fecha IS NOT DISTINCT FROM d.fecha
GROUP BY k.archivo, d.archivo
