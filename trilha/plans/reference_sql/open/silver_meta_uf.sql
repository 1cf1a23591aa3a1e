SELECT * FROM s_meta_uf
