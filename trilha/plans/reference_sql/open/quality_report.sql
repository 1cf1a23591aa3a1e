SELECT * FROM (SELECT 'duplicidade' AS categoria, 'check_unique_key:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM s_resultado_municipio GROUP BY ano, id_municipio, serie, rede_codigo))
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
SELECT 'duplicidade' AS categoria, 'check_unique_key:uf_integrado' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT coalesce(sum(n - 1), 0) AS o FROM (SELECT count(*) AS n FROM i_uf GROUP BY ano, sigla_uf, rede_codigo)))
UNION ALL
SELECT * FROM (SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.ano' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.id_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE id_municipio IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.rede_codigo' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.taxa_alfabetizacao_observada' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE taxa_alfabetizacao_observada IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_municipio.media_portugues' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE media_portugues IS NULL) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.ano' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.sigla_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE sigla_uf IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.rede_codigo' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.taxa_alfabetizacao_observada' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE taxa_alfabetizacao_observada IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:resultado_uf.media_portugues' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE media_portugues IS NULL) AS o FROM s_resultado_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_municipio.ano' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano IS NULL) AS o FROM s_meta_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_municipio.id_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE id_municipio IS NULL) AS o FROM s_meta_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_municipio.rede_codigo' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo IS NULL) AS o FROM s_meta_municipio)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_uf.ano' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano IS NULL) AS o FROM s_meta_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_uf.sigla_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE sigla_uf IS NULL) AS o FROM s_meta_uf)
UNION ALL
SELECT 'nulos' AS categoria, 'check_not_null:meta_uf.rede_codigo' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo IS NULL) AS o FROM s_meta_uf))
UNION ALL
SELECT * FROM (SELECT 'nulos' AS categoria, 'profile_null_share:resultado_municipio.proporcao_aluno_nivel_0' AS teste, (true) AS passou, 'AVISO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano = 2023 AND proporcao_aluno_nivel_0 IS NULL) AS o FROM s_resultado_municipio))
UNION ALL
SELECT * FROM (SELECT 'chaves' AS categoria, 'check_id_length:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE id_municipio IS NULL OR length(id_municipio) <> 7) AS o FROM s_resultado_municipio))
UNION ALL
SELECT * FROM (SELECT 'chaves' AS categoria, 'check_id_digits:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE id_municipio IS NULL OR NOT regexp_full_match(id_municipio, '[0-9]+')) AS o FROM s_resultado_municipio))
UNION ALL
SELECT * FROM (SELECT 'chaves' AS categoria, 'check_known_codes:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE rede_codigo = -1) AS o FROM s_resultado_municipio))
UNION ALL
SELECT * FROM (SELECT 'chaves' AS categoria, 'check_orphans:municipio_integrado' AS teste, (o = 0) AS passou, 'AVISO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE NOT tem_meta) AS o FROM i_municipio))
UNION ALL
SELECT * FROM (SELECT 'consistencia' AS categoria, 'check_result_coverage:resultado_uf' AS teste, (o = 27) AS passou, 'AVISO' AS severidade, o AS ocorrencias FROM (SELECT count(DISTINCT sigla_uf) AS o FROM s_resultado_uf))
UNION ALL
SELECT * FROM (SELECT 'consistencia' AS categoria, 'check_target_coverage:meta_uf' AS teste, (o = 27) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(DISTINCT sigla_uf) AS o FROM s_meta_uf))
UNION ALL
SELECT * FROM (SELECT * FROM (SELECT 'consistencia' AS categoria, 'check_aggregate_envelope:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE t2 IS NOT NULL AND t3 IS NOT NULL AND t5 IS NOT NULL AND (t5 < least(t2, t3) - 0.01 OR t5 > greatest(t2, t3) + 0.01)) AS o FROM (SELECT ano, id_municipio, avg(CASE WHEN rede_codigo = 2 THEN taxa_alfabetizacao_observada END) AS t2, avg(CASE WHEN rede_codigo = 3 THEN taxa_alfabetizacao_observada END) AS t3, avg(CASE WHEN rede_codigo = 5 THEN taxa_alfabetizacao_observada END) AS t5 FROM s_resultado_municipio WHERE rede_codigo IN (2, 3, 5) AND ano IS NOT NULL AND id_municipio IS NOT NULL AND taxa_alfabetizacao_observada IS NOT NULL GROUP BY ano, id_municipio))) WHERE (SELECT count(*) FILTER (WHERE t2 IS NOT NULL) > 0 AND count(*) FILTER (WHERE t3 IS NOT NULL) > 0 AND count(*) FILTER (WHERE t5 IS NOT NULL) > 0 FROM (SELECT ano, id_municipio, avg(CASE WHEN rede_codigo = 2 THEN taxa_alfabetizacao_observada END) AS t2, avg(CASE WHEN rede_codigo = 3 THEN taxa_alfabetizacao_observada END) AS t3, avg(CASE WHEN rede_codigo = 5 THEN taxa_alfabetizacao_observada END) AS t5 FROM s_resultado_municipio WHERE rede_codigo IN (2, 3, 5) AND ano IS NOT NULL AND id_municipio IS NOT NULL AND taxa_alfabetizacao_observada IS NOT NULL GROUP BY ano, id_municipio)))
UNION ALL
SELECT * FROM (SELECT 'consistencia' AS categoria, 'check_reconciliation:meta_municipio' AS teste, (o = 0) AS passou, 'AVISO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE abs(m.taxa_alfabetizacao_referencia - r.taxa_alfabetizacao_observada) > 0.06) AS o FROM s_meta_municipio m JOIN (SELECT * FROM s_resultado_municipio WHERE rede_codigo = 3) r ON m.ano IS NOT DISTINCT FROM r.ano AND m.id_municipio IS NOT DISTINCT FROM r.id_municipio))
UNION ALL
SELECT * FROM (SELECT 'dominio' AS categoria, 'check_rate_range:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE taxa_alfabetizacao_observada < 0 OR taxa_alfabetizacao_observada > 100) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'dominio' AS categoria, 'check_rate_range:resultado_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE taxa_alfabetizacao_observada < 0 OR taxa_alfabetizacao_observada > 100) AS o FROM s_resultado_uf))
UNION ALL
SELECT * FROM (SELECT 'dominio' AS categoria, 'check_score_range:resultado_municipio' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE media_portugues < 500 OR media_portugues > 1000) AS o FROM s_resultado_municipio)
UNION ALL
SELECT 'dominio' AS categoria, 'check_score_range:resultado_uf' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE media_portugues < 500 OR media_portugues > 1000) AS o FROM s_resultado_uf))
UNION ALL
SELECT * FROM (SELECT 'dominio' AS categoria, 'check_max_cardinality:resultado_municipio' AS teste, (o <= 5570) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(DISTINCT id_municipio) AS o FROM s_resultado_municipio))
UNION ALL
SELECT * FROM (SELECT 'invariante' AS categoria, 'check_comparable_exists:municipio_integrado' AS teste, (o > 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE situacao IN ('atingiu', 'abaixo')) AS o FROM i_municipio))
UNION ALL
SELECT * FROM (SELECT 'invariante' AS categoria, 'check_attainment_plausible:municipio_integrado' AS teste, (100.0 * met / n > 0 AND 100.0 * met / n < 100) AS passou, 'ERRO' AS severidade, met AS ocorrencias FROM (SELECT count(*) FILTER (WHERE situacao = 'atingiu') AS met, count(*) FILTER (WHERE situacao IN ('atingiu', 'abaixo')) AS n FROM i_municipio) WHERE n > 0)
UNION ALL
SELECT * FROM (SELECT 'invariante' AS categoria, 'check_gap_recomputed:municipio_integrado' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE meta_do_ano IS NOT NULL AND diferenca_para_meta IS NOT NULL AND abs(taxa_alfabetizacao_observada - meta_do_ano - diferenca_para_meta) > 0.011) AS o FROM i_municipio))
UNION ALL
SELECT * FROM (SELECT 'invariante' AS categoria, 'check_status_filled:municipio_integrado' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE situacao IS NULL) AS o FROM i_municipio))
