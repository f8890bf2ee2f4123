-- Companies joined to their active head-office rows.
SELECT e.cnpj_basico, e.razao_social, e.natureza_juridica, e.qualificacao_responsavel,
  CASE WHEN regexp_full_match(regexp_replace(replace(e.capital_social_str, ',', '.'), '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(regexp_replace(replace(e.capital_social_str, ',', '.'), '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2))
  END AS capital_social,
  e.porte_empresa, e.ente_federativo_responsavel,
  s.cnpj_basico || s.cnpj_ordem || s.cnpj_dv AS cnpj, s.nome_fantasia, s.situacao_cadastral
FROM empresas e JOIN estabelecimentos s
  ON s.cnpj_basico = e.cnpj_basico AND s.matriz_filial = '1' AND s.situacao_cadastral = '02'
