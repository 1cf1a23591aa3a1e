SELECT 'consistencia' AS categoria, 'check_result_coverage:resultado_uf' AS teste, (o = 27) AS passou, 'AVISO' AS severidade, o AS ocorrencias FROM (SELECT count(DISTINCT sigla_uf) AS o FROM s_resultado_uf)
