SELECT 'dominio' AS categoria, 'check_score_range:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE media_portugues < 500 OR media_portugues > 1000) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'dominio' AS categoria, 'check_score_range:resultado_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE media_portugues < 500 OR media_portugues > 1000) AS o FROM s_resultado_uf)
