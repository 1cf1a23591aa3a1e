SELECT * FROM i_municipio
