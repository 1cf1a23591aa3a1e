SELECT 'chaves' AS categoria, 'check_known_codes:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo = -1) AS o FROM s_resultado_municipio)
