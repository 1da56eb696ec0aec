SELECT strftime(min(fecha), '%Y-%m') AS periodo_desde, strftime(max(fecha), '%Y-%m') AS periodo_hasta,
       count(*)::BIGINT AS registros, count(DISTINCT pozo_id)::BIGINT AS pozos,
       count(DISTINCT empresa_grupo)::BIGINT AS empresas,
       CASE WHEN count(yacimiento) > 0 THEN count(DISTINCT yacimiento)::BIGINT END AS yacimientos
FROM fact
