SELECT 'invariante' AS categoria, 'check_comparable_exists:municipio_integrado' AS teste, (o > 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE situacao IN ('atingiu', 'abaixo')) AS o FROM i_municipio)
