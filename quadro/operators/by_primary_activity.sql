-- Every logged primary-activity listing.
WITH p AS (SELECT DISTINCT CASE WHEN contains(param, '-') THEN trim(replace(split_part(param, ' ', 1), '-', ''), ' ') ELSE trim(param, ' ') END AS probe FROM acessos
           WHERE endpoint = '/api/cnpj/cnae_principal/{cnae}' AND param IS NOT NULL)
SELECT DISTINCT p.probe, e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj
FROM estabelecimentos e JOIN p ON e.cnae_fiscal = p.probe
