SELECT * FROM s_resultado_municipio
