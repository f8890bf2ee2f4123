-- Partner companies in partner or officer roles, first 100.
WITH hq AS (
  SELECT cnpj_basico, min(cnpj_basico || cnpj_ordem || cnpj_dv) AS cnpj
  FROM estabelecimentos WHERE matriz_filial = '1' GROUP BY cnpj_basico),
q AS (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'qualificacao_socio' GROUP BY codigo),
sp AS (SELECT s.*, hq.cnpj AS held, qq.d AS qd, r.d AS rd FROM socios s
       LEFT JOIN hq ON hq.cnpj_basico = s.cnpj_basico
       LEFT JOIN q AS qq ON qq.codigo = s.qualificacao_socio
       LEFT JOIN q AS r ON r.codigo = s.qualificacao_representante_legal),
edges AS (
  SELECT 'PJ_' || cnpj_cpf_socio AS id1, 'PJ_' || held AS id2, coalesce(qd, 'Sócio') AS descricao, 'socios' AS comentario
  FROM sp WHERE length(cnpj_cpf_socio) = 14
  UNION ALL SELECT 'PF_' || cnpj_cpf_socio || '-' || nome_socio, 'PJ_' || held, coalesce(qd, 'Sócio'), 'socios'
  FROM sp WHERE length(cnpj_cpf_socio) = 11 AND nome_socio <> ''
  UNION ALL SELECT 'PE_' || nome_socio, 'PJ_' || held, coalesce(qd, 'Sócio Exterior'), 'socios'
  FROM sp WHERE cnpj_cpf_socio = ''
  UNION ALL SELECT 'PF_' || representante_legal || '-' || nome_representante, 'PE_' || nome_socio,
         'rep-sócio-' || coalesce(rd, 'Representante'), 'socios'
  FROM sp WHERE cnpj_cpf_socio = '' AND representante_legal <> '***000000**'
  UNION ALL SELECT 'PF_' || representante_legal || '-' || nome_representante, 'PJ_' || cnpj_cpf_socio,
         'rep-sócio-' || coalesce(rd, 'Representante'), 'socios'
  FROM sp WHERE length(cnpj_cpf_socio) = 14 AND representante_legal <> '***000000**'
  UNION ALL SELECT 'PF_' || representante_legal || '-' || nome_representante, 'PF_' || cnpj_cpf_socio || '-' || nome_socio,
         'rep-sócio-' || coalesce(rd, 'Representante'), 'socios'
  FROM sp WHERE length(cnpj_cpf_socio) = 11 AND representante_legal <> '***000000**'
  UNION ALL SELECT 'PJ_' || b.cnpj_basico || b.cnpj_ordem || b.cnpj_dv, 'PJ_' || h.cnpj_basico || h.cnpj_ordem || h.cnpj_dv,
         'filial', 'estabelecimento'
  FROM estabelecimentos b JOIN estabelecimentos h
    ON h.cnpj_basico = b.cnpj_basico AND b.matriz_filial = '2' AND h.matriz_filial = '1'),
seeds AS (
  SELECT DISTINCT lpad(regexp_replace(param, '[^0-9]', '', 'g'), 14, '0') AS seed FROM acessos
  WHERE endpoint = '/api/cruzamentos/analise/grupo_economico/{cnpj}' AND param IS NOT NULL
    AND length(regexp_replace(param, '[^0-9]', '', 'g')) <= 14),
pairs AS (SELECT DISTINCT s.seed, e.id1 AS member, e.descricao FROM edges e JOIN seeds s ON e.id2 = 'PJ_' || s.seed
          WHERE starts_with(e.id1, 'PJ_') AND e.descricao IN ('Sócio', 'Administrador', 'Diretor', 'Presidente')),
n AS (SELECT seed, member, descricao, row_number() OVER (PARTITION BY seed ORDER BY member, descricao) AS position FROM pairs)
SELECT seed AS cnpj, CAST(position AS INTEGER) AS position, substr(member, 4) AS empresa, descricao FROM n WHERE position <= 100
