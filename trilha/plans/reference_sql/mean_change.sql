SELECT count(variacao_pontos) AS municipios_com_variacao,
  (CASE WHEN count(variacao_pontos) > 0 THEN (CASE WHEN sum(CAST(variacao_pontos AS DECIMAL(28,9))) < 0 THEN -1 ELSE 1 END)
     * ((200 * CAST(abs(sum(CAST(variacao_pontos AS DECIMAL(28,9)))) * 1000000000 AS HUGEINT) + count(variacao_pontos) * 1000000000)
        // (2 * count(variacao_pontos) * 1000000000)) / 100.0 + 0.0 END) AS media_variacao
FROM g_evolucao_temporal
