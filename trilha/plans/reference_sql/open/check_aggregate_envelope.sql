SELECT * FROM (SELECT 'consistencia' AS categoria, 'check_aggregate_envelope:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE t2 IS NOT NULL AND t3 IS NOT NULL AND t5 IS NOT NULL AND (t5 < least(t2, t3) - 0.01 OR t5 > greatest(t2, t3) + 0.01)) AS o FROM (SELECT ano, id_municipio, avg(CASE WHEN rede_codigo = 2 THEN taxa_alfabetizacao_observada END) AS t2, avg(CASE WHEN rede_codigo = 3 THEN taxa_alfabetizacao_observada END) AS t3, avg(CASE WHEN rede_codigo = 5 THEN taxa_alfabetizacao_observada END) AS t5 FROM s_resultado_municipio WHERE rede_codigo IN (2, 3, 5) AND ano IS NOT NULL AND id_municipio IS NOT NULL AND taxa_alfabetizacao_observada IS NOT NULL GROUP BY ano, id_municipio))) WHERE (SELECT count(*) FILTER (WHERE t2 IS NOT NULL) > 0 AND count(*) FILTER (WHERE t3 IS NOT NULL) > 0 AND count(*) FILTER (WHERE t5 IS NOT NULL) > 0 FROM (SELECT ano, id_municipio, avg(CASE WHEN rede_codigo = 2 THEN taxa_alfabetizacao_observada END) AS t2, avg(CASE WHEN rede_codigo = 3 THEN taxa_alfabetizacao_observada END) AS t3, avg(CASE WHEN rede_codigo = 5 THEN taxa_alfabetizacao_observada END) AS t5 FROM s_resultado_municipio WHERE rede_codigo IN (2, 3, 5) AND ano IS NOT NULL AND id_municipio IS NOT NULL AND taxa_alfabetizacao_observada IS NOT NULL GROUP BY ano, id_municipio))
