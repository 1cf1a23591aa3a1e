SELECT s.ano_publicacao, s.sigla_uf, s.ano_meta, s.meta, n.meta_nacional,
  round((s.meta - n.meta_nacional) * 100) / 100 + 0.0 AS diferenca
FROM (
  SELECT m.ano AS ano_publicacao, m.sigla_uf, y.ano_meta,
    CASE y.ano_meta WHEN 2024 THEN meta_alfabetizacao_2024 WHEN 2025 THEN meta_alfabetizacao_2025
      WHEN 2026 THEN meta_alfabetizacao_2026 WHEN 2027 THEN meta_alfabetizacao_2027 WHEN 2028 THEN meta_alfabetizacao_2028
      WHEN 2029 THEN meta_alfabetizacao_2029 WHEN 2030 THEN meta_alfabetizacao_2030 END AS meta
  FROM s_meta_uf m, (SELECT CAST(range AS BIGINT) AS ano_meta FROM range(2024, 2031)) y
) s
JOIN (
  SELECT b.ano AS ano_publicacao, y.ano_meta,
    CASE y.ano_meta WHEN 2024 THEN meta_alfabetizacao_2024 WHEN 2025 THEN meta_alfabetizacao_2025
      WHEN 2026 THEN meta_alfabetizacao_2026 WHEN 2027 THEN meta_alfabetizacao_2027 WHEN 2028 THEN meta_alfabetizacao_2028
      WHEN 2029 THEN meta_alfabetizacao_2029 WHEN 2030 THEN meta_alfabetizacao_2030 END AS meta_nacional
  FROM s_meta_brasil b, (SELECT CAST(range AS BIGINT) AS ano_meta FROM range(2024, 2031)) y
) n ON s.ano_publicacao = n.ano_publicacao AND s.ano_meta = n.ano_meta
WHERE s.meta IS NOT NULL AND n.meta_nacional IS NOT NULL
