SELECT 'nulos' AS categoria, 'profile_null_share:resultado_municipio.proporcao_aluno_nivel_0' AS teste, (true) AS passou, 'AVISO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE ano = 2023 AND proporcao_aluno_nivel_0 IS NULL) AS o FROM s_resultado_municipio)
