SELECT id_municipio, sigla_uf, regiao, taxa_2023, taxa_2024, pares, media_pares_2024,
  round((taxa_2024 - media_pares_2024) * 100) / 100 + 0.0 AS diferenca
FROM (
  SELECT a.id_municipio, a.sigla_uf, a.regiao, a.taxa_2023, a.taxa_2024, count(b.taxa_2024) AS pares,
    (CASE WHEN count(b.taxa_2024) > 0 THEN (CASE WHEN sum(CAST(b.taxa_2024 AS DECIMAL(28,9))) < 0 THEN -1 ELSE 1 END)
       * ((200 * CAST(abs(sum(CAST(b.taxa_2024 AS DECIMAL(28,9)))) * 1000000000 AS HUGEINT) + count(b.taxa_2024) * 1000000000)
          // (2 * count(b.taxa_2024) * 1000000000)) / 100.0 + 0.0 END) AS media_pares_2024
  FROM (SELECT * FROM g_evolucao_temporal WHERE id_municipio IS NOT NULL AND regiao IS NOT NULL AND taxa_2023 IS NOT NULL AND taxa_2024 IS NOT NULL) a
  LEFT JOIN (SELECT * FROM g_evolucao_temporal WHERE id_municipio IS NOT NULL AND taxa_2023 IS NOT NULL AND taxa_2024 IS NOT NULL) b
    ON a.regiao = b.regiao AND a.id_municipio <> b.id_municipio AND abs(round(a.taxa_2023 * 100) - round(b.taxa_2023 * 100)) <= 200
  GROUP BY a.id_municipio, a.sigla_uf, a.regiao, a.taxa_2023, a.taxa_2024
) p
