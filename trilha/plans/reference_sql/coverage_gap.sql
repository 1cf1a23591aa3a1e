SELECT DISTINCT sigla_uf FROM s_meta_uf WHERE sigla_uf IS NOT NULL
  AND sigla_uf NOT IN (SELECT sigla_uf FROM s_resultado_uf WHERE sigla_uf IS NOT NULL)
