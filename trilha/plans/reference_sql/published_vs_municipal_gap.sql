SELECT ano, sigla_uf, taxa_publicada_inep, taxa_media_dos_municipios,
  round((taxa_publicada_inep - taxa_media_dos_municipios) * 100) / 100 + 0.0 AS diferenca
FROM g_indicador_uf WHERE taxa_publicada_inep IS NOT NULL AND taxa_media_dos_municipios IS NOT NULL
