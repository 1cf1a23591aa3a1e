SELECT m.ano AS ano_publicacao, m.rede_codigo, y.ano_meta,
  CASE y.ano_meta WHEN 2024 THEN meta_alfabetizacao_2024 WHEN 2025 THEN meta_alfabetizacao_2025
    WHEN 2026 THEN meta_alfabetizacao_2026 WHEN 2027 THEN meta_alfabetizacao_2027 WHEN 2028 THEN meta_alfabetizacao_2028
    WHEN 2029 THEN meta_alfabetizacao_2029 WHEN 2030 THEN meta_alfabetizacao_2030 END AS meta,
  m.taxa_alfabetizacao_referencia, m.percentual_participacao
FROM s_meta_brasil m, (SELECT CAST(range AS BIGINT) AS ano_meta FROM range(2024, 2031)) y
