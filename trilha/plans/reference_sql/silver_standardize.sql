SELECT 'resultado_municipio' AS tabela, (SELECT count(*) FROM s_resultado_municipio) AS linhas,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM s_resultado_municipio GROUP BY ano, id_municipio, serie, rede_codigo)) AS chaves_duplicadas
UNION ALL SELECT 'resultado_uf', (SELECT count(*) FROM s_resultado_uf),
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM s_resultado_uf GROUP BY ano, sigla_uf, serie, rede_codigo))
UNION ALL SELECT 'meta_municipio', (SELECT count(*) FROM s_meta_municipio),
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM s_meta_municipio GROUP BY ano, id_municipio, rede_codigo))
UNION ALL SELECT 'meta_uf', (SELECT count(*) FROM s_meta_uf),
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM s_meta_uf GROUP BY ano, sigla_uf, rede_codigo))
UNION ALL SELECT 'meta_brasil', (SELECT count(*) FROM s_meta_brasil),
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM s_meta_brasil GROUP BY ano, rede_codigo))
