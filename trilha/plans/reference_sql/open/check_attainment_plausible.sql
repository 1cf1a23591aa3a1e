SELECT 'invariante' AS categoria, 'check_attainment_plausible:municipio_integrado' AS teste, (100.0 * met / n > 0 AND 100.0 * met / n < 100) AS passou, 'ERRO' AS severidade, met AS ocorrencias FROM (SELECT count(*) FILTER (WHERE situacao = 'atingiu') AS met, count(*) FILTER (WHERE situacao IN ('atingiu', 'abaixo')) AS n FROM i_municipio) WHERE n > 0
