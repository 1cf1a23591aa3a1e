SELECT p.ano, d.sigla_uf, count(*) AS municipios,
  count(*) FILTER (WHERE g > 0) AS municipal_acima,
  count(*) FILTER (WHERE g < 0) AS estadual_acima,
  (CASE WHEN sum(CAST(g AS DECIMAL(28,9))) < 0 THEN -1 ELSE 1 END)
     * ((200 * CAST(abs(sum(CAST(g AS DECIMAL(28,9)))) * 1000000000 AS HUGEINT) + count(*) * 1000000000)
        // (2 * count(*) * 1000000000)) / 100.0 + 0.0 AS diferenca_media
FROM (
  SELECT ano, id_municipio, round((taxa_rede_3 - taxa_rede_2) * 100) / 100 + 0.0 AS g FROM (
    SELECT ano, id_municipio,
      avg(CASE WHEN rede_codigo = 2 THEN taxa_alfabetizacao_observada END) AS taxa_rede_2,
      avg(CASE WHEN rede_codigo = 3 THEN taxa_alfabetizacao_observada END) AS taxa_rede_3
    FROM s_resultado_municipio
    WHERE rede_codigo IN (2, 3, 5) AND ano IS NOT NULL AND id_municipio IS NOT NULL AND taxa_alfabetizacao_observada IS NOT NULL
    GROUP BY ano, id_municipio
  ) WHERE taxa_rede_2 IS NOT NULL AND taxa_rede_3 IS NOT NULL
) p LEFT JOIN dim_uf d ON substr(p.id_municipio, 1, 2) = d.codigo_uf
GROUP BY p.ano, d.sigla_uf
