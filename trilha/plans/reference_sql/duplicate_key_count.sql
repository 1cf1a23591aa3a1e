SELECT ano, id_municipio, serie, rede_codigo, count(*) AS linhas
FROM s_resultado_municipio GROUP BY ano, id_municipio, serie, rede_codigo HAVING count(*) > 1
