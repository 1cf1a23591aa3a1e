SELECT * FROM g_meta_vs_resultado
