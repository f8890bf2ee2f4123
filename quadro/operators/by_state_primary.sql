-- Sites matching a requested state and a requested primary activity.
WITH u AS (SELECT DISTINCT trim(upper(param)) AS uf_probe FROM acessos
           WHERE endpoint = '/api/cnpj/uf/{uf}' AND param IS NOT NULL),
c AS (SELECT DISTINCT CASE WHEN contains(param, '-') THEN trim(replace(split_part(param, ' ', 1), '-', ''), ' ') ELSE trim(param, ' ') END AS cnae_probe FROM acessos
      WHERE endpoint = '/api/cnpj/cnae_principal/{cnae}' AND param IS NOT NULL)
SELECT DISTINCT u.uf_probe, c.cnae_probe, e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj
FROM estabelecimentos e JOIN u ON e.uf = u.uf_probe JOIN c ON e.cnae_fiscal = c.cnae_probe
