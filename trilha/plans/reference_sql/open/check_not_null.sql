SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.ano' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.id_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE id_municipio IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.rede_codigo' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.taxa_alfabetizacao_observada' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE taxa_alfabetizacao_observada IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.media_portugues' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE media_portugues IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.ano' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.sigla_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE sigla_uf IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.rede_codigo' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.taxa_alfabetizacao_observada' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE taxa_alfabetizacao_observada IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.media_portugues' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE media_portugues IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_municipio.ano' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano IS NULL) AS o FROM s_meta_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_municipio.id_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE id_municipio IS NULL) AS o FROM s_meta_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_municipio.rede_codigo' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo IS NULL) AS o FROM s_meta_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_uf.ano' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano IS NULL) AS o FROM s_meta_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_uf.sigla_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE sigla_uf IS NULL) AS o FROM s_meta_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_uf.rede_codigo' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo IS NULL) AS o FROM s_meta_uf)
