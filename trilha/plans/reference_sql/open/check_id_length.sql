SELECT 'chaves' AS categoria, 'check_id_length:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE id_municipio IS NULL OR length(id_municipio) <> 7) AS o FROM s_resultado_municipio)
