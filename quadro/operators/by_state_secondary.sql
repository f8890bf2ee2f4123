-- Sites matching a requested state and a requested secondary activity token.
WITH u AS (SELECT DISTINCT trim(upper(param)) AS uf_probe FROM acessos
           WHERE endpoint = '/api/cnpj/uf/{uf}' AND param IS NOT NULL),
c AS (SELECT DISTINCT CASE WHEN contains(param, '-') THEN trim(replace(split_part(param, ' ', 1), '-', ''), ' ') ELSE trim(param, ' ') END AS cnae_probe FROM acessos
      WHERE endpoint = '/api/cnpj/cnae_secundaria/{cnae}' AND param IS NOT NULL),
t AS (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, uf, unnest(string_split(cnae_fiscal_secundaria, ',')) AS token
      FROM estabelecimentos)
SELECT DISTINCT u.uf_probe, c.cnae_probe, t.cnpj FROM t JOIN u ON t.uf = u.uf_probe JOIN c ON t.token = c.cnae_probe
