SELECT 'invariante' AS categoria, 'check_status_filled:municipio_integrado' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE situacao IS NULL) AS o FROM i_municipio)
