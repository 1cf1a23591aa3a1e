SELECT * FROM s_meta_brasil
