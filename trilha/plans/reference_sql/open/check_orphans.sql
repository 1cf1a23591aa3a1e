SELECT 'chaves' AS categoria, 'check_orphans:municipio_integrado' AS teste, (o = 0) AS passou, 'AVISO' AS severidade, o AS ocorrencias FROM (SELECT count(*) FILTER (WHERE NOT tem_meta) AS o FROM i_municipio)
