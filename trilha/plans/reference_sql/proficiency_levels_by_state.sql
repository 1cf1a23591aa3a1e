SELECT ano, sigla_uf, count(*) AS linhas, avg(proporcao_aluno_nivel_0) AS media_nivel_0, avg(proporcao_aluno_nivel_1) AS media_nivel_1, avg(proporcao_aluno_nivel_2) AS media_nivel_2, avg(proporcao_aluno_nivel_3) AS media_nivel_3, avg(proporcao_aluno_nivel_4) AS media_nivel_4, avg(proporcao_aluno_nivel_5) AS media_nivel_5, avg(proporcao_aluno_nivel_6) AS media_nivel_6, avg(proporcao_aluno_nivel_7) AS media_nivel_7, avg(proporcao_aluno_nivel_8) AS media_nivel_8
FROM g_indicador_municipio WHERE rede_codigo = 3 GROUP BY ano, sigla_uf
