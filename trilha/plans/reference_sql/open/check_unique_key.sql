SELECT 'duplicidade' AS categoria, 'check_unique_key:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM s_resultado_municipio GROUP BY ano, id_municipio, serie, rede_codigo))
UNION ALL
SELECT 'duplicidade' AS categoria, 'check_unique_key:resultado_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM s_resultado_uf GROUP BY ano, sigla_uf, serie, rede_codigo))
UNION ALL
SELECT 'duplicidade' AS categoria, 'check_unique_key:meta_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM s_meta_municipio GROUP BY ano, id_municipio, rede_codigo))
UNION ALL
SELECT 'duplicidade' AS categoria, 'check_unique_key:meta_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM s_meta_uf GROUP BY ano, sigla_uf, rede_codigo))
UNION ALL
SELECT 'duplicidade' AS categoria, 'check_unique_key:meta_brasil' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM s_meta_brasil GROUP BY ano, rede_codigo))
UNION ALL
SELECT 'duplicidade' AS categoria, 'check_unique_key:municipio_integrado' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM i_municipio GROUP BY ano, id_municipio, rede_codigo))
UNION ALL
SELECT 'duplicidade' AS categoria, 'check_unique_key:uf_integrado' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM i_uf GROUP BY ano, sigla_uf, rede_codigo))
