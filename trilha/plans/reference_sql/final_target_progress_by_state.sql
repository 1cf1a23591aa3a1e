SELECT ano, sigla_uf, count(*) AS com_meta_2030,
  count(*) FILTER (WHERE distancia_para_2030 <= 0) AS alcancaram_2030,
  (CASE WHEN sum(CAST(distancia_para_2030 AS DECIMAL(28,9))) < 0 THEN -1 ELSE 1 END)
     * ((200 * CAST(abs(sum(CAST(distancia_para_2030 AS DECIMAL(28,9)))) * 1000000000 AS HUGEINT) + count(*) * 1000000000)
        // (2 * count(*) * 1000000000)) / 100.0 + 0.0 AS distancia_media,
  max(distancia_para_2030) AS distancia_maxima,
  100.0 * count(*) FILTER (WHERE distancia_para_2030 <= 0) / count(*) AS percentual
FROM g_meta_vs_resultado WHERE distancia_para_2030 IS NOT NULL GROUP BY ano, sigla_uf
