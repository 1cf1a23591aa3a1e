SELECT * FROM s_meta_municipio
