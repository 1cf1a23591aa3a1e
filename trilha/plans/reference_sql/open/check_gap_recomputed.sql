SELECT 'invariante' AS categoria, 'check_gap_recomputed:municipio_integrado' AS teste, (o = 0) AS passou, 'ERRO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE meta_do_ano IS NOT NULL AND diferenca_para_meta IS NOT NULL AND abs(taxa_alfabetizacao_observada - meta_do_ano - diferenca_para_meta) > 0.011) AS o FROM i_municipio)
