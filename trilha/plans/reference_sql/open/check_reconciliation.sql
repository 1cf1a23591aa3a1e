SELECT 'consistencia' AS categoria, 'check_reconciliation:meta_municipio' AS teste, (o = 0) AS passou, 'AVISO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE abs(m.taxa_alfabetizacao_referencia - r.taxa_alfabetizacao_observada) > 0.06) AS o FROM s_meta_municipio m JOIN (SELECT * FROM s_resultado_municipio WHERE rede_codigo = 3) r ON m.ano IS NOT DISTINCT FROM r.ano AND m.id_municipio IS NOT DISTINCT FROM r.id_municipio)
