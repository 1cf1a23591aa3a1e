SELECT ano, regiao, count(*) AS comparaveis, count(*) FILTER (WHERE situacao = 'atingiu') AS atingiram,
  100.0 * count(*) FILTER (WHERE situacao = 'atingiu') / count(*) AS percentual
FROM g_meta_vs_resultado WHERE situacao IN ('atingiu', 'abaixo') GROUP BY ano, regiao
