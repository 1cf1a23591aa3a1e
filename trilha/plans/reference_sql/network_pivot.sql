SELECT ano, id_municipio,
  avg(CASE WHEN rede_codigo = 2 THEN taxa_alfabetizacao_observada END) AS taxa_rede_2,
  avg(CASE WHEN rede_codigo = 3 THEN taxa_alfabetizacao_observada END) AS taxa_rede_3,
  avg(CASE WHEN rede_codigo = 5 THEN taxa_alfabetizacao_observada END) AS taxa_rede_5
FROM s_resultado_municipio
WHERE rede_codigo IN (2, 3, 5) AND ano IS NOT NULL AND id_municipio IS NOT NULL AND taxa_alfabetizacao_observada IS NOT NULL
GROUP BY ano, id_municipio
