SELECT ano, desvio, pares,
  100.0 * sum(pares) OVER (PARTITION BY ano ORDER BY desvio) / sum(pares) OVER (PARTITION BY ano) AS percentual_ate
FROM (
  SELECT t.ano, round(abs(t.taxa_alfabetizacao_referencia - r.taxa_alfabetizacao_observada) * 100) / 100 AS desvio, count(*) AS pares
  FROM s_meta_municipio t
  JOIN s_resultado_municipio r ON t.ano IS NOT DISTINCT FROM r.ano AND t.id_municipio IS NOT DISTINCT FROM r.id_municipio AND r.rede_codigo = 3
  WHERE t.taxa_alfabetizacao_referencia IS NOT NULL AND r.taxa_alfabetizacao_observada IS NOT NULL
  GROUP BY ALL
) p
