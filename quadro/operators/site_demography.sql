WITH s AS (
  SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, uf, substr(cnae_fiscal, 1, 2) AS divisao,
         situacao_cadastral, data_inicio_atividades AS aberta, data_situacao_cadastral AS mudou
  FROM estabelecimentos
), events AS (
  SELECT DISTINCT cnpj, uf, divisao, CAST(substr(aberta, 1, 4) AS INT) AS ano, 1 AS aberto
  FROM s WHERE regexp_full_match(aberta, '[0-9]{8}') AND aberta <> '00000000'
  UNION ALL
  SELECT DISTINCT cnpj, uf, divisao, CAST(substr(mudou, 1, 4) AS INT), 0
  FROM s WHERE situacao_cadastral = '08' AND regexp_full_match(mudou, '[0-9]{8}') AND mudou <> '00000000'
), years AS (
  SELECT ano, uf, divisao, CAST(sum(aberto) AS BIGINT) AS abertos, CAST(sum(1 - aberto) AS BIGINT) AS baixados
  FROM events GROUP BY ALL
)
SELECT ano, uf, divisao, abertos, baixados,
       CAST(sum(abertos - baixados) OVER (PARTITION BY uf, divisao ORDER BY ano) AS BIGINT) AS saldo
FROM years
