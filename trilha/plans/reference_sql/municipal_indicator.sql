SELECT * FROM g_indicador_municipio
