SELECT ano, sigla_uf, rede_codigo, count(*) AS linhas,
  count(*) FILTER (WHERE media_acima_do_corte) AS acima,
  100.0 * count(*) FILTER (WHERE media_acima_do_corte) / count(*) AS percentual
FROM g_indicador_municipio WHERE media_acima_do_corte IS NOT NULL GROUP BY ano, sigla_uf, rede_codigo
