SELECT * FROM i_uf
