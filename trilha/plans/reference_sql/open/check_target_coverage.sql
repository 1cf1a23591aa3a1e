SELECT 'consistencia' AS categoria, 'check_target_coverage:meta_uf' AS teste, (o = 27) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(DISTINCT sigla_uf) AS o FROM s_meta_uf)
