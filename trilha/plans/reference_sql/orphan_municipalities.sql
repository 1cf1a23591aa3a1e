SELECT id_municipio, count(*) AS linhas, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM i_municipio WHERE NOT tem_meta GROUP BY id_municipio
