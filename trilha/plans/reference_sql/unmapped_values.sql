SELECT regexp_replace(rede, '^\s+|\s+$', '', 'g') AS valor, count(*) AS linhas
FROM resultado_municipio
WHERE rede IS NULL OR regexp_replace(rede, '^\s+|\s+$', '', 'g') NOT IN ('0', '2', 'Estadual', '3', 'Municipal', '5', 'Pública', 'Publica')
GROUP BY 1
