SELECT * FROM g_evolucao_temporal
