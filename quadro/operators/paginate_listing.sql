-- First page (50) of every logged state listing, ordered by site id.
WITH p AS (SELECT DISTINCT trim(upper(param)) AS probe FROM acessos
           WHERE endpoint = '/api/cnpj/uf/{uf}' AND param IS NOT NULL),
l AS (SELECT DISTINCT p.probe, e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj
      FROM estabelecimentos e JOIN p ON e.uf = p.probe),
n AS (SELECT probe, cnpj, row_number() OVER (PARTITION BY probe ORDER BY cnpj) AS position FROM l)
SELECT probe, CAST(position AS INTEGER) AS position, cnpj FROM n WHERE position <= 50
