SELECT 'dominio' AS categoria, 'check_rate_range:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE taxa_alfabetizacao_observada < 0 OR taxa_alfabetizacao_observada > 100) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'dominio' AS categoria, 'check_rate_range:resultado_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE taxa_alfabetizacao_observada < 0 OR taxa_alfabetizacao_observada > 100) AS o FROM s_resultado_uf)
