-- Head-office flag and registry status as '<code> - <text>'.
SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj,
  CASE matriz_filial WHEN '1' THEN '1 - MATRIZ' WHEN '2' THEN '2 - FILIAL' ELSE matriz_filial END AS matriz_filial,
  CASE situacao_cadastral WHEN '01' THEN '01 - NULA' WHEN '02' THEN '02 - ATIVA' WHEN '03' THEN '03 - SUSPENSA'
       WHEN '04' THEN '04 - INAPTA' WHEN '08' THEN '08 - BAIXADA' ELSE situacao_cadastral END AS situacao_cadastral
FROM estabelecimentos
