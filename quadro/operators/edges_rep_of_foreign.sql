-- Edges from legal representatives to the foreign partners they represent.
WITH hq AS (
  SELECT cnpj_basico, min(cnpj_basico || cnpj_ordem || cnpj_dv) AS cnpj
  FROM estabelecimentos WHERE matriz_filial = '1' GROUP BY cnpj_basico),
q AS (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'qualificacao_socio' GROUP BY codigo)
SELECT 'PF_' || s.representante_legal || '-' || s.nome_representante AS id1, 'PE_' || s.nome_socio AS id2, 'rep-sócio-' || coalesce(r.d, 'Representante') AS descricao, 'socios' AS comentario
FROM socios s
LEFT JOIN hq ON hq.cnpj_basico = s.cnpj_basico
LEFT JOIN q ON q.codigo = s.qualificacao_socio
LEFT JOIN q AS r ON r.codigo = s.qualificacao_representante_legal
WHERE s.cnpj_cpf_socio = '' AND s.representante_legal <> '***000000**'
