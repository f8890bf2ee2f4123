-- Every logged municipality-name listing (LIKE '%name%' on upper-cased names).
WITH p AS (SELECT DISTINCT upper(param) AS probe FROM acessos
           WHERE endpoint = '/api/cnpj/municipio/{nome}' AND param IS NOT NULL),
m AS (SELECT DISTINCT p.probe, c.codigo FROM p JOIN codigos c
           ON c.tabela = 'municipio' AND upper(c.descricao) LIKE '%' || p.probe || '%')
SELECT DISTINCT m.probe, e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj
FROM estabelecimentos e JOIN m ON e.municipio = m.codigo
