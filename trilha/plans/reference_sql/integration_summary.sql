SELECT 'municipio' AS nivel, count(*) AS linhas, count(*) FILTER (WHERE NOT tem_meta) AS sem_meta,
  count(*) FILTER (WHERE situacao IN ('atingiu', 'abaixo', 'avaliado')) AS comparaveis,
  count(*) FILTER (WHERE situacao = 'atingiu') AS atingiu, count(*) FILTER (WHERE situacao = 'abaixo') AS abaixo
FROM i_municipio
UNION ALL
SELECT 'uf', count(*), count(*) FILTER (WHERE NOT tem_meta),
  count(*) FILTER (WHERE situacao IN ('atingiu', 'abaixo', 'avaliado')),
  count(*) FILTER (WHERE situacao = 'atingiu'), count(*) FILTER (WHERE situacao = 'abaixo')
FROM i_uf
