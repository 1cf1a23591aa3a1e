-- Shared CTEs: silver, integrated and gold tables rebuilt from the raw tables (DuckDB dialect).
WITH
s_resultado_municipio AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(ano, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS ano,
    CASE WHEN length(regexp_replace(id_municipio, '^\s+|\s+$', '', 'g')) < 7 THEN lpad(regexp_replace(id_municipio, '^\s+|\s+$', '', 'g'), 7, '0') ELSE regexp_replace(id_municipio, '^\s+|\s+$', '', 'g') END AS id_municipio,
    CASE WHEN regexp_full_match(regexp_replace(serie, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(serie, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(serie, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(serie, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS serie,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 0 WHEN '2' THEN 2 WHEN 'Estadual' THEN 2 WHEN '3' THEN 3 WHEN 'Municipal' THEN 3 WHEN '5' THEN 5 WHEN 'Pública' THEN 5 WHEN 'Publica' THEN 5 ELSE -1 END AS rede_codigo,
    CASE WHEN regexp_full_match(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS taxa_alfabetizacao_observada,
    CASE WHEN regexp_full_match(regexp_replace(media_portugues, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(media_portugues, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS media_portugues,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_0, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_0, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_0,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_1, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_1,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_2,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_3, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_3,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_4, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_4, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_4,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_5, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_5, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_5,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_6, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_6, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_6,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_7, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_7, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_7,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_8, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_8, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_8,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 'nao_identificada' WHEN '2' THEN 'estadual' WHEN 'Estadual' THEN 'estadual' WHEN '3' THEN 'municipal' WHEN 'Municipal' THEN 'municipal' WHEN '5' THEN 'publica' WHEN 'Pública' THEN 'publica' WHEN 'Publica' THEN 'publica' ELSE 'desconhecida' END AS rede_nome
  FROM resultado_municipio
),
s_resultado_uf AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(ano, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS ano,
    upper(regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g')) AS sigla_uf,
    CASE WHEN regexp_full_match(regexp_replace(serie, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(serie, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(serie, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(serie, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS serie,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 0 WHEN '2' THEN 2 WHEN 'Estadual' THEN 2 WHEN '3' THEN 3 WHEN 'Municipal' THEN 3 WHEN '5' THEN 5 WHEN 'Pública' THEN 5 WHEN 'Publica' THEN 5 ELSE -1 END AS rede_codigo,
    CASE WHEN regexp_full_match(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS taxa_alfabetizacao_observada,
    CASE WHEN regexp_full_match(regexp_replace(media_portugues, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(media_portugues, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS media_portugues,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_0, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_0, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_0,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_1, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_1,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_2,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_3, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_3,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_4, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_4, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_4,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_5, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_5, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_5,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_6, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_6, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_6,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_7, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_7, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_7,
    CASE WHEN regexp_full_match(regexp_replace(proporcao_aluno_nivel_8, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(proporcao_aluno_nivel_8, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS proporcao_aluno_nivel_8,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 'nao_identificada' WHEN '2' THEN 'estadual' WHEN 'Estadual' THEN 'estadual' WHEN '3' THEN 'municipal' WHEN 'Municipal' THEN 'municipal' WHEN '5' THEN 'publica' WHEN 'Pública' THEN 'publica' WHEN 'Publica' THEN 'publica' ELSE 'desconhecida' END AS rede_nome
  FROM resultado_uf
),
s_meta_municipio AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(ano, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS ano,
    CASE WHEN length(regexp_replace(id_municipio, '^\s+|\s+$', '', 'g')) < 7 THEN lpad(regexp_replace(id_municipio, '^\s+|\s+$', '', 'g'), 7, '0') ELSE regexp_replace(id_municipio, '^\s+|\s+$', '', 'g') END AS id_municipio,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 0 WHEN '2' THEN 2 WHEN 'Estadual' THEN 2 WHEN '3' THEN 3 WHEN 'Municipal' THEN 3 WHEN '5' THEN 5 WHEN 'Pública' THEN 5 WHEN 'Publica' THEN 5 ELSE -1 END AS rede_codigo,
    CASE WHEN regexp_full_match(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS taxa_alfabetizacao_referencia,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2024, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2024, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2024,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2025, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2025, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2025,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2026, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2026, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2026,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2027, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2027, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2027,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2028, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2028, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2028,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2029, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2029, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2029,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2030, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2030, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2030,
    CASE WHEN regexp_full_match(regexp_replace(percentual_participacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(percentual_participacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS percentual_participacao,
    CASE WHEN regexp_full_match(regexp_replace(nivel_alfabetizacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(nivel_alfabetizacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS nivel_alfabetizacao,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 'nao_identificada' WHEN '2' THEN 'estadual' WHEN 'Estadual' THEN 'estadual' WHEN '3' THEN 'municipal' WHEN 'Municipal' THEN 'municipal' WHEN '5' THEN 'publica' WHEN 'Pública' THEN 'publica' WHEN 'Publica' THEN 'publica' ELSE 'desconhecida' END AS rede_nome
  FROM meta_municipio
),
s_meta_uf AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(ano, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS ano,
    upper(regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g')) AS sigla_uf,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 0 WHEN '2' THEN 2 WHEN 'Estadual' THEN 2 WHEN '3' THEN 3 WHEN 'Municipal' THEN 3 WHEN '5' THEN 5 WHEN 'Pública' THEN 5 WHEN 'Publica' THEN 5 ELSE -1 END AS rede_codigo,
    CASE WHEN regexp_full_match(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS taxa_alfabetizacao_referencia,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2024, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2024, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2024,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2025, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2025, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2025,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2026, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2026, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2026,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2027, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2027, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2027,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2028, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2028, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2028,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2029, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2029, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2029,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2030, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2030, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2030,
    CASE WHEN regexp_full_match(regexp_replace(percentual_participacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(percentual_participacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS percentual_participacao,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 'nao_identificada' WHEN '2' THEN 'estadual' WHEN 'Estadual' THEN 'estadual' WHEN '3' THEN 'municipal' WHEN 'Municipal' THEN 'municipal' WHEN '5' THEN 'publica' WHEN 'Pública' THEN 'publica' WHEN 'Publica' THEN 'publica' ELSE 'desconhecida' END AS rede_nome
  FROM meta_uf
),
s_meta_brasil AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(ano, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS ano,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 0 WHEN '2' THEN 2 WHEN 'Estadual' THEN 2 WHEN '3' THEN 3 WHEN 'Municipal' THEN 3 WHEN '5' THEN 5 WHEN 'Pública' THEN 5 WHEN 'Publica' THEN 5 ELSE -1 END AS rede_codigo,
    CASE WHEN regexp_full_match(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(taxa_alfabetizacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS taxa_alfabetizacao_referencia,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2024, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2024, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2024,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2025, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2025, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2025,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2026, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2026, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2026,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2027, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2027, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2027,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2028, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2028, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2028,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2029, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2029, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2029,
    CASE WHEN regexp_full_match(regexp_replace(meta_alfabetizacao_2030, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(meta_alfabetizacao_2030, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS meta_alfabetizacao_2030,
    CASE WHEN regexp_full_match(regexp_replace(percentual_participacao, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(percentual_participacao, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS percentual_participacao,
    CASE regexp_replace(rede, '^\s+|\s+$', '', 'g') WHEN '0' THEN 'nao_identificada' WHEN '2' THEN 'estadual' WHEN 'Estadual' THEN 'estadual' WHEN '3' THEN 'municipal' WHEN 'Municipal' THEN 'municipal' WHEN '5' THEN 'publica' WHEN 'Pública' THEN 'publica' WHEN 'Publica' THEN 'publica' ELSE 'desconhecida' END AS rede_nome
  FROM meta_brasil
),
i_municipio_j AS (
  SELECT r.*, t.taxa_alfabetizacao_referencia, t.meta_alfabetizacao_2024, t.meta_alfabetizacao_2025, t.meta_alfabetizacao_2026, t.meta_alfabetizacao_2027, t.meta_alfabetizacao_2028, t.meta_alfabetizacao_2029, t.meta_alfabetizacao_2030, t.percentual_participacao, t.nivel_alfabetizacao,
    coalesce(t.t_hit, false) AS tem_meta,
    CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END AS meta_do_ano,
    (CASE WHEN ((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100) - floor(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) = 0.5 THEN (CASE WHEN CAST(floor(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) AS BIGINT) % 2 = 0 THEN floor(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) ELSE floor(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) + 1 END) ELSE round(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) END / 100 + 0.0) AS diferenca_para_meta
  FROM (SELECT * FROM s_resultado_municipio WHERE rede_codigo = 3) r
  LEFT JOIN (SELECT ano AS t_ano, id_municipio AS t_ent, rede_codigo AS t_rede, taxa_alfabetizacao_referencia, meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026, meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030, percentual_participacao, nivel_alfabetizacao, true AS t_hit FROM s_meta_municipio WHERE rede_codigo = 3) t
    ON r.ano IS NOT DISTINCT FROM t.t_ano AND r.id_municipio IS NOT DISTINCT FROM t.t_ent AND r.rede_codigo = t.t_rede
),
i_municipio AS (
  SELECT *,
    CASE WHEN NOT tem_meta THEN 'municipio_sem_meta'
         WHEN ano < 2024 THEN 'ano_anterior_a_trajetoria'
         WHEN ano >= 2024 AND meta_do_ano IS NULL THEN 'meta_do_ano_ausente'
         WHEN diferenca_para_meta >= 0 THEN 'atingiu'
         WHEN diferenca_para_meta < 0 THEN 'abaixo'
         ELSE 'avaliado' END AS situacao
  FROM i_municipio_j
),
i_uf_j AS (
  SELECT r.*, t.taxa_alfabetizacao_referencia, t.meta_alfabetizacao_2024, t.meta_alfabetizacao_2025, t.meta_alfabetizacao_2026, t.meta_alfabetizacao_2027, t.meta_alfabetizacao_2028, t.meta_alfabetizacao_2029, t.meta_alfabetizacao_2030, t.percentual_participacao,
    coalesce(t.t_hit, false) AS tem_meta,
    CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END AS meta_do_ano,
    (CASE WHEN ((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100) - floor(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) = 0.5 THEN (CASE WHEN CAST(floor(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) AS BIGINT) % 2 = 0 THEN floor(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) ELSE floor(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) + 1 END) ELSE round(((r.taxa_alfabetizacao_observada - (CASE r.ano WHEN 2024 THEN t.meta_alfabetizacao_2024 WHEN 2025 THEN t.meta_alfabetizacao_2025 WHEN 2026 THEN t.meta_alfabetizacao_2026 WHEN 2027 THEN t.meta_alfabetizacao_2027 WHEN 2028 THEN t.meta_alfabetizacao_2028 WHEN 2029 THEN t.meta_alfabetizacao_2029 WHEN 2030 THEN t.meta_alfabetizacao_2030 END)) * 100)) END / 100 + 0.0) AS diferenca_para_meta
  FROM (SELECT * FROM s_resultado_uf WHERE rede_codigo = 5) r
  LEFT JOIN (SELECT ano AS t_ano, sigla_uf AS t_ent, rede_codigo AS t_rede, taxa_alfabetizacao_referencia, meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026, meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030, percentual_participacao, true AS t_hit FROM s_meta_uf WHERE rede_codigo = 5) t
    ON r.ano IS NOT DISTINCT FROM t.t_ano AND r.sigla_uf IS NOT DISTINCT FROM t.t_ent AND r.rede_codigo = t.t_rede
),
i_uf AS (
  SELECT *,
    CASE WHEN NOT tem_meta THEN 'municipio_sem_meta'
         WHEN ano < 2024 THEN 'ano_anterior_a_trajetoria'
         WHEN ano >= 2024 AND meta_do_ano IS NULL THEN 'meta_do_ano_ausente'
         WHEN diferenca_para_meta >= 0 THEN 'atingiu'
         WHEN diferenca_para_meta < 0 THEN 'abaixo'
         ELSE 'avaliado' END AS situacao
  FROM i_uf_j
),
g_indicador_municipio AS (
  SELECT r.ano, r.id_municipio, d.sigla_uf, d.nome_uf, d.regiao, r.rede_codigo, r.rede_nome,
    r.taxa_alfabetizacao_observada AS taxa_alfabetizacao, r.media_portugues,
    r.media_portugues >= 743.0 AS media_acima_do_corte, r.proporcao_aluno_nivel_0, r.proporcao_aluno_nivel_1, r.proporcao_aluno_nivel_2, r.proporcao_aluno_nivel_3, r.proporcao_aluno_nivel_4, r.proporcao_aluno_nivel_5, r.proporcao_aluno_nivel_6, r.proporcao_aluno_nivel_7, r.proporcao_aluno_nivel_8
  FROM s_resultado_municipio r LEFT JOIN dim_uf d ON substr(r.id_municipio, 1, 2) = d.codigo_uf
),
g_state_rollup AS (
  SELECT ano, substr(id_municipio, 1, 2) AS codigo_uf, count(*) AS municipios_com_dado,
    (CASE WHEN count(taxa_alfabetizacao_observada) > 0 THEN (CASE WHEN sum(CAST(taxa_alfabetizacao_observada AS DECIMAL(28,9))) < 0 THEN -((200 * CAST(abs(sum(CAST(taxa_alfabetizacao_observada AS DECIMAL(28,9)))) * 1000000000 AS HUGEINT) + count(taxa_alfabetizacao_observada) * 1000000000) // (2 * count(taxa_alfabetizacao_observada) * 1000000000)) ELSE ((200 * CAST(abs(sum(CAST(taxa_alfabetizacao_observada AS DECIMAL(28,9)))) * 1000000000 AS HUGEINT) + count(taxa_alfabetizacao_observada) * 1000000000) // (2 * count(taxa_alfabetizacao_observada) * 1000000000)) END) / 100.0 + 0.0 END) AS taxa_media_dos_municipios,
    (CASE WHEN count(media_portugues) > 0 THEN (CASE WHEN sum(CAST(media_portugues AS DECIMAL(28,9))) < 0 THEN -((200 * CAST(abs(sum(CAST(media_portugues AS DECIMAL(28,9)))) * 1000000000 AS HUGEINT) + count(media_portugues) * 1000000000) // (2 * count(media_portugues) * 1000000000)) ELSE ((200 * CAST(abs(sum(CAST(media_portugues AS DECIMAL(28,9)))) * 1000000000 AS HUGEINT) + count(media_portugues) * 1000000000) // (2 * count(media_portugues) * 1000000000)) END) / 100.0 + 0.0 END) AS media_portugues_municipios
  FROM s_resultado_municipio WHERE rede_codigo = 3
  GROUP BY ano, substr(id_municipio, 1, 2)
),
g_indicador_uf AS (
  SELECT d.sigla_uf, d.nome_uf, d.regiao, a.ano, p.taxa_alfabetizacao_observada AS taxa_publicada_inep,
    p.media_portugues AS media_portugues_inep, a.municipios_com_dado, a.taxa_media_dos_municipios,
    a.media_portugues_municipios,
    rank() OVER (PARTITION BY a.ano ORDER BY a.taxa_media_dos_municipios DESC NULLS LAST) AS posicao_nacional
  FROM g_state_rollup a
  JOIN dim_uf d ON a.codigo_uf = d.codigo_uf
  LEFT JOIN (SELECT * FROM s_resultado_uf WHERE rede_codigo = 5) p ON p.sigla_uf = d.sigla_uf AND p.ano = a.ano
),
g_meta_vs_resultado AS (
  SELECT i.ano, i.id_municipio, d.sigla_uf, d.nome_uf, d.regiao, i.taxa_alfabetizacao_observada AS taxa_observada,
    i.meta_do_ano, i.diferenca_para_meta, i.situacao, i.tem_meta, i.meta_alfabetizacao_2030,
    (round((i.meta_alfabetizacao_2030 - i.taxa_alfabetizacao_observada) * 100) / 100 + 0.0) AS distancia_para_2030,
    CASE WHEN i.situacao IS NULL OR i.situacao NOT IN ('atingiu', 'abaixo') THEN 'nao_comparavel'
         WHEN i.diferenca_para_meta >= 10 THEN 'muito_acima'
         WHEN i.diferenca_para_meta >= 0 THEN 'acima'
         WHEN i.diferenca_para_meta >= -10 THEN 'pouco_abaixo'
         WHEN i.diferenca_para_meta >= -25 THEN 'abaixo'
         ELSE 'muito_abaixo' END AS faixa_desempenho,
    i.percentual_participacao
  FROM i_municipio i LEFT JOIN dim_uf d ON substr(i.id_municipio, 1, 2) = d.codigo_uf
),
g_year_pivot AS (
  SELECT id_municipio,
    max(CASE WHEN ano = 2023 THEN taxa_alfabetizacao_observada END) AS taxa_2023,
    max(CASE WHEN ano = 2024 THEN taxa_alfabetizacao_observada END) AS taxa_2024,
    max(CASE WHEN ano = 2023 THEN media_portugues END) AS media_2023,
    max(CASE WHEN ano = 2024 THEN media_portugues END) AS media_2024
  FROM s_resultado_municipio WHERE rede_codigo = 3
  GROUP BY id_municipio
),
g_evolucao_temporal AS (
  SELECT p.id_municipio, d.sigla_uf, d.nome_uf, d.regiao, p.taxa_2023, p.taxa_2024,
    (round((p.taxa_2024 - p.taxa_2023) * 100) / 100 + 0.0) AS variacao_pontos,
    (round((p.media_2024 - p.media_2023) * 100) / 100 + 0.0) AS variacao_media_portugues,
    CASE WHEN p.taxa_2023 IS NULL OR p.taxa_2024 IS NULL THEN 'serie_incompleta'
         WHEN p.taxa_2024 - p.taxa_2023 > 0 THEN 'melhorou'
         WHEN p.taxa_2024 - p.taxa_2023 < 0 THEN 'piorou'
         ELSE 'estavel' END AS tendencia
  FROM g_year_pivot p LEFT JOIN dim_uf d ON substr(p.id_municipio, 1, 2) = d.codigo_uf
)
