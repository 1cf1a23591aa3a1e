SELECT 'chaves' AS categoria, 'check_id_digits:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE id_municipio IS NULL OR NOT regexp_full_match(id_municipio, '[0-9]+')) AS o FROM s_resultado_municipio)
