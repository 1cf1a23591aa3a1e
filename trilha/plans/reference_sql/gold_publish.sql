SELECT 'indicador_municipio' AS tabela, (SELECT count(*) FROM g_indicador_municipio) AS linhas, true AS particionada_por_ano
UNION ALL SELECT 'indicador_uf', (SELECT count(*) FROM g_indicador_uf), false
UNION ALL SELECT 'meta_vs_resultado', (SELECT count(*) FROM g_meta_vs_resultado), true
UNION ALL SELECT 'evolucao_temporal', (SELECT count(*) FROM g_evolucao_temporal), false
