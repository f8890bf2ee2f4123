-- Distinct edges read while expanding each requested network, keeping the
-- least (distance, direction, label) per (origin, target).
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
good AS (SELECT * FROM edges WHERE id1 IS NOT NULL AND id2 IS NOT NULL),
adj AS (
  SELECT id1 AS node, id2 AS other, id1 AS origem, id2 AS destino, descricao AS tipo, 'saida' AS direcao
  FROM (SELECT *, row_number() OVER (PARTITION BY id1 ORDER BY id2, descricao, comentario) AS rn FROM good)
  WHERE rn <= 50
  UNION ALL
  SELECT id2, id1, id1, id2, descricao, 'entrada'
  FROM (SELECT *, row_number() OVER (PARTITION BY id2 ORDER BY id1, descricao, comentario) AS rn FROM good)
  WHERE rn <= 50),
req AS (
  SELECT DISTINCT lpad(regexp_replace(param, '[^0-9]', '', 'g'), 14, '0') AS seed, nivel FROM acessos
  WHERE endpoint = '/api/cruzamentos/rede/{cnpj}' AND param IS NOT NULL AND nivel BETWEEN 1 AND 3
    AND length(regexp_replace(param, '[^0-9]', '', 'g')) <= 14),
v0 AS (SELECT DISTINCT seed, 'PJ_' || seed AS id, 0 AS distance FROM req),
c0 AS (SELECT v.seed, a.other, a.origem, a.destino, a.tipo, a.direcao, 0 AS distance FROM v0 v JOIN adj a ON a.node = v.id),
v1 AS (SELECT DISTINCT c.seed, c.other AS id, 1 AS distance FROM c0 c
       WHERE NOT EXISTS (SELECT 1 FROM v0 WHERE v0.seed = c.seed AND v0.id = c.other)),
c1 AS (SELECT v.seed, a.other, a.origem, a.destino, a.tipo, a.direcao, 1 AS distance FROM v1 v JOIN adj a ON a.node = v.id),
v2 AS (SELECT DISTINCT c.seed, c.other AS id, 2 AS distance FROM c1 c
       WHERE NOT EXISTS (SELECT 1 FROM v0 WHERE v0.seed = c.seed AND v0.id = c.other)
         AND NOT EXISTS (SELECT 1 FROM v1 WHERE v1.seed = c.seed AND v1.id = c.other)),
c2 AS (SELECT v.seed, a.other, a.origem, a.destino, a.tipo, a.direcao, 2 AS distance FROM v2 v JOIN adj a ON a.node = v.id),
v3 AS (SELECT DISTINCT c.seed, c.other AS id, 3 AS distance FROM c2 c
       WHERE NOT EXISTS (SELECT 1 FROM v0 WHERE v0.seed = c.seed AND v0.id = c.other)
         AND NOT EXISTS (SELECT 1 FROM v1 WHERE v1.seed = c.seed AND v1.id = c.other)
         AND NOT EXISTS (SELECT 1 FROM v2 WHERE v2.seed = c.seed AND v2.id = c.other)),
nodes AS (SELECT * FROM v0 UNION ALL SELECT * FROM v1 UNION ALL SELECT * FROM v2 UNION ALL SELECT * FROM v3),
cands AS (SELECT * FROM c0 UNION ALL SELECT * FROM c1 UNION ALL SELECT * FROM c2),
kept AS (
  SELECT r.seed, r.nivel, c.origem, c.destino,
         arg_min(c.tipo, (c.distance, c.direcao, c.tipo)) AS tipo,
         arg_min(c.direcao, (c.distance, c.direcao, c.tipo)) AS direcao
  FROM req r JOIN cands c ON c.seed = r.seed WHERE c.distance < r.nivel
  GROUP BY r.seed, r.nivel, c.origem, c.destino)
SELECT seed, CAST(nivel AS INTEGER) AS nivel, origem || '->' || destino AS id, origem, destino, tipo, direcao
FROM kept
