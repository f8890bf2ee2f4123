-- Every logged state listing: distinct sites whose state equals the cleaned probe.
WITH p AS (SELECT DISTINCT trim(upper(param)) AS probe FROM acessos
           WHERE endpoint = '/api/cnpj/uf/{uf}' AND param IS NOT NULL)
SELECT DISTINCT p.probe, e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj
FROM estabelecimentos e JOIN p ON e.uf = p.probe
