SELECT 'dominio' AS categoria, 'check_max_cardinality:resultado_municipio' AS teste, (o <= 5570) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(DISTINCT id_municipio) AS o FROM s_resultado_municipio)
