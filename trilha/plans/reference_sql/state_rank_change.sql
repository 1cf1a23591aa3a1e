SELECT sigla_uf, posicao_2023, posicao_2024, posicao_2023 - posicao_2024 AS mudanca FROM (
  SELECT sigla_uf, min(CASE WHEN ano = 2023 THEN posicao_nacional END) AS posicao_2023,
    min(CASE WHEN ano = 2024 THEN posicao_nacional END) AS posicao_2024
  FROM g_indicador_uf WHERE ano IN (2023, 2024) GROUP BY sigla_uf)
