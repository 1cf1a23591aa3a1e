SELECT * FROM (
  SELECT a.id_municipio, a.rede_codigo, y.ano_meta,
    CASE y.ano_meta WHEN 2024 THEN a.meta_alfabetizacao_2024 WHEN 2025 THEN a.meta_alfabetizacao_2025
      WHEN 2026 THEN a.meta_alfabetizacao_2026 WHEN 2027 THEN a.meta_alfabetizacao_2027 WHEN 2028 THEN a.meta_alfabetizacao_2028
      WHEN 2029 THEN a.meta_alfabetizacao_2029 WHEN 2030 THEN a.meta_alfabetizacao_2030 END AS meta_2023,
    CASE y.ano_meta WHEN 2024 THEN b.meta_alfabetizacao_2024 WHEN 2025 THEN b.meta_alfabetizacao_2025
      WHEN 2026 THEN b.meta_alfabetizacao_2026 WHEN 2027 THEN b.meta_alfabetizacao_2027 WHEN 2028 THEN b.meta_alfabetizacao_2028
      WHEN 2029 THEN b.meta_alfabetizacao_2029 WHEN 2030 THEN b.meta_alfabetizacao_2030 END AS meta_2024
  FROM s_meta_municipio a
  JOIN s_meta_municipio b ON a.id_municipio = b.id_municipio AND a.rede_codigo = b.rede_codigo
  CROSS JOIN (SELECT CAST(range AS BIGINT) AS ano_meta FROM range(2024, 2031)) y
  WHERE a.ano = 2023 AND b.ano = 2024
) p, LATERAL (SELECT round((meta_2024 - meta_2023) * 100) / 100 + 0.0 AS revisao) r
WHERE meta_2023 IS NOT NULL AND meta_2024 IS NOT NULL
