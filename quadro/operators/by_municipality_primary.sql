-- Sites in a municipality matching a requested name, with a requested primary activity.
WITH p AS (SELECT DISTINCT upper(param) AS probe FROM acessos
           WHERE endpoint = '/api/cnpj/municipio/{nome}' AND param IS NOT NULL),
m AS (SELECT DISTINCT p.probe, c.codigo FROM p JOIN codigos c
           ON c.tabela = 'municipio' AND upper(c.descricao) LIKE '%' || p.probe || '%'),
c AS (SELECT DISTINCT CASE WHEN contains(param, '-') THEN trim(replace(split_part(param, ' ', 1), '-', ''), ' ') ELSE trim(param, ' ') END AS cnae_probe FROM acessos
      WHERE endpoint = '/api/cnpj/cnae_principal/{cnae}' AND param IS NOT NULL)
SELECT DISTINCT m.probe AS nome_probe, c.cnae_probe, e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj
FROM estabelecimentos e JOIN m ON e.municipio = m.codigo JOIN c ON e.cnae_fiscal = c.cnae_probe
