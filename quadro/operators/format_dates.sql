-- yyyyMMdd dates as dd/MM/yyyy; sentinels give ''.
SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj,
  CASE WHEN regexp_full_match(data_situacao_cadastral, '\s*(0|00000000|nan)?\s*') THEN ''
       WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}')
       THEN substr(data_situacao_cadastral, 7, 2) || '/' || substr(data_situacao_cadastral, 5, 2) || '/' || substr(data_situacao_cadastral, 1, 4)
       ELSE data_situacao_cadastral END AS data_situacao_cadastral,
  CASE WHEN regexp_full_match(data_inicio_atividades, '\s*(0|00000000|nan)?\s*') THEN ''
       WHEN regexp_full_match(data_inicio_atividades, '[0-9]{8}')
       THEN substr(data_inicio_atividades, 7, 2) || '/' || substr(data_inicio_atividades, 5, 2) || '/' || substr(data_inicio_atividades, 1, 4)
       ELSE data_inicio_atividades END AS data_inicio_atividades,
  CASE WHEN regexp_full_match(data_situacao_especial, '\s*(0|00000000|nan)?\s*') THEN ''
       WHEN regexp_full_match(data_situacao_especial, '[0-9]{8}')
       THEN substr(data_situacao_especial, 7, 2) || '/' || substr(data_situacao_especial, 5, 2) || '/' || substr(data_situacao_especial, 1, 4)
       ELSE data_situacao_especial END AS data_situacao_especial
FROM estabelecimentos
