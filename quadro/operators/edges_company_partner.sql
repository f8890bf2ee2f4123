-- Ownership edges from partner companies to the held company's head office.
WITH hq AS (
  SELECT cnpj_basico, min(cnpj_basico || cnpj_ordem || cnpj_dv) AS cnpj
  FROM estabelecimentos WHERE matriz_filial = '1' GROUP BY cnpj_basico),
q AS (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'qualificacao_socio' GROUP BY codigo)
SELECT 'PJ_' || s.cnpj_cpf_socio AS id1, 'PJ_' || hq.cnpj AS id2, coalesce(q.d, 'Sócio') AS descricao, 'socios' AS comentario
FROM socios s
LEFT JOIN hq ON hq.cnpj_basico = s.cnpj_basico
LEFT JOIN q ON q.codigo = s.qualificacao_socio
LEFT JOIN q AS r ON r.codigo = s.qualificacao_representante_legal
WHERE length(s.cnpj_cpf_socio) = 14
