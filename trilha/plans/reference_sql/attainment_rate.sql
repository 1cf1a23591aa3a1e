SELECT * FROM (
  SELECT 'municipio' AS nivel, count(*) FILTER (WHERE situacao IN ('atingiu', 'abaixo')) AS comparaveis,
    count(*) FILTER (WHERE situacao = 'atingiu') AS atingiram FROM i_municipio
  UNION ALL
  SELECT 'uf', count(*) FILTER (WHERE situacao IN ('atingiu', 'abaixo')), count(*) FILTER (WHERE situacao = 'atingiu')
  FROM i_uf
) x, LATERAL (SELECT 100.0 * atingiram / comparaveis AS percentual) y
WHERE comparaveis > 0
