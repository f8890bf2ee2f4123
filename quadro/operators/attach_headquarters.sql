-- Each partner row with the smallest head-office site id of its root.
WITH hq AS (
  SELECT cnpj_basico, min(cnpj_basico || cnpj_ordem || cnpj_dv) AS cnpj
  FROM estabelecimentos WHERE matriz_filial = '1' GROUP BY cnpj_basico)
SELECT s.cnpj_basico, s.nome_socio, s.cnpj_cpf_socio, hq.cnpj
FROM socios s LEFT JOIN hq ON hq.cnpj_basico = s.cnpj_basico
