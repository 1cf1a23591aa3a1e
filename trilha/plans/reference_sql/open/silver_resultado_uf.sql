SELECT * FROM s_resultado_uf
