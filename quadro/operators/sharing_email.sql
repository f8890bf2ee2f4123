-- Every logged shared-e-mail lookup with the sites linked to it.
WITH t AS (
  SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, situacao_cadastral,
         regexp_replace(regexp_replace(regexp_replace(coalesce(correio_eletronico, ''), '^\s+|\s+$', '', 'g'),
                                       '^''', ''), '''$', '') AS e
  FROM estabelecimentos),
k AS (SELECT cnpj, situacao_cadastral, lower(e) AS email FROM t WHERE contains(e, '@')),
c AS (SELECT email, count_if(situacao_cadastral = '02') AS valor FROM k GROUP BY email HAVING valor > 1),
l AS (SELECT k.cnpj, k.email FROM k JOIN c USING (email)),
pr AS (SELECT DISTINCT lower(regexp_replace(param, '^\s+|\s+$', '', 'g')) AS email FROM acessos
       WHERE endpoint = '/api/cruzamentos/emails/compartilhados' AND param IS NOT NULL)
SELECT pr.email, CAST(count(l.cnpj) AS BIGINT) AS total, coalesce(list_sort(list(l.cnpj) FILTER (WHERE l.cnpj IS NOT NULL)), []::VARCHAR[]) AS cnpjs
FROM pr LEFT JOIN l ON l.email = pr.email GROUP BY pr.email
