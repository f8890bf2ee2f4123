-- Every logged secondary-activity listing: the probe is one whole untrimmed token.
WITH p AS (SELECT DISTINCT CASE WHEN contains(param, '-') THEN trim(replace(split_part(param, ' ', 1), '-', ''), ' ') ELSE trim(param, ' ') END AS probe FROM acessos
           WHERE endpoint = '/api/cnpj/cnae_secundaria/{cnae}' AND param IS NOT NULL),
t AS (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, unnest(string_split(cnae_fiscal_secundaria, ',')) AS token
      FROM estabelecimentos)
SELECT DISTINCT p.probe, t.cnpj FROM t JOIN p ON t.token = p.probe
