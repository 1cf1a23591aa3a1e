SELECT ano, regiao, faixa_desempenho, count(*) AS linhas
FROM g_meta_vs_resultado GROUP BY ano, regiao, faixa_desempenho
