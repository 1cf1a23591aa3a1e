SELECT tendencia, count(*) AS municipios FROM g_evolucao_temporal GROUP BY tendencia ORDER BY municipios DESC
