-- Partners of head-office sites with masked ids and readable labels.
WITH hq AS (
  SELECT cnpj_basico, min(cnpj_basico || cnpj_ordem || cnpj_dv) AS cnpj
  FROM estabelecimentos WHERE matriz_filial = '1' GROUP BY cnpj_basico),
q AS (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'qualificacao_socio' GROUP BY codigo),
pa AS (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'pais' GROUP BY codigo)
SELECT hq.cnpj,
  CASE s.identificador_de_socio WHEN '1' THEN '1 - PESSOA JURÍDICA' WHEN '2' THEN '2 - PESSOA FÍSICA'
       WHEN '3' THEN '3 - ESTRANGEIRO' ELSE s.identificador_de_socio END AS identificador_de_socio,
  s.nome_socio,
  CASE length(s.cnpj_cpf_socio) WHEN 11 THEN '***' || substr(s.cnpj_cpf_socio, 4, 6) || '**'
       WHEN 14 THEN '***' || substr(s.cnpj_cpf_socio, 7, 3) || '**' ELSE s.cnpj_cpf_socio END AS cnpj_cpf_socio,
  CASE WHEN s.qualificacao_socio IS NULL OR s.qualificacao_socio = '' THEN NULL
       WHEN q1.d IS NOT NULL THEN s.qualificacao_socio || ' - ' || q1.d ELSE s.qualificacao_socio END AS qualificacao_socio,
  s.data_entrada_sociedade,
  CASE WHEN s.pais IS NULL OR s.pais = '' THEN NULL
       WHEN pa.d IS NOT NULL THEN s.pais || ' - ' || pa.d ELSE s.pais END AS pais,
  CASE length(s.representante_legal) WHEN 11 THEN '***' || substr(s.representante_legal, 4, 6) || '**'
       WHEN 14 THEN '***' || substr(s.representante_legal, 7, 3) || '**' ELSE s.representante_legal END
    AS representante_legal,
  s.nome_representante,
  CASE WHEN s.qualificacao_representante_legal IS NULL OR s.qualificacao_representante_legal = '' THEN NULL
       WHEN q2.d IS NOT NULL THEN s.qualificacao_representante_legal || ' - ' || q2.d
       ELSE s.qualificacao_representante_legal END AS qualificacao_representante_legal,
  CASE s.faixa_etaria WHEN '0' THEN '0 - Não se aplica' WHEN '1' THEN '1 - 0 a 12 anos'
       WHEN '2' THEN '2 - 13 a 20 anos' WHEN '3' THEN '3 - 21 a 30 anos' WHEN '4' THEN '4 - 31 a 40 anos'
       WHEN '5' THEN '5 - 41 a 50 anos' WHEN '6' THEN '6 - 51 a 60 anos' WHEN '7' THEN '7 - Acima de 60 anos'
       WHEN '8' THEN '8 - 71 a 80 anos' WHEN '9' THEN '9 - Acima de 80 anos' ELSE s.faixa_etaria END AS faixa_etaria
FROM socios s
JOIN hq ON hq.cnpj_basico = s.cnpj_basico
LEFT JOIN q AS q1 ON q1.codigo = s.qualificacao_socio
LEFT JOIN pa ON pa.codigo = s.pais
LEFT JOIN q AS q2 ON q2.codigo = s.qualificacao_representante_legal
