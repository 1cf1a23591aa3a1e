SELECT * FROM g_indicador_uf
