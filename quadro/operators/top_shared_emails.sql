-- The 100 e-mails held by the most active sites (at least 2).
WITH t AS (
  SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, situacao_cadastral,
         regexp_replace(regexp_replace(regexp_replace(coalesce(correio_eletronico, ''), '^\s+|\s+$', '', 'g'),
                                       '^''', ''), '''$', '') AS e
  FROM estabelecimentos),
k AS (SELECT cnpj, situacao_cadastral, lower(e) AS email FROM t WHERE contains(e, '@')),
c AS (SELECT email, count_if(situacao_cadastral = '02') AS valor FROM k GROUP BY email HAVING valor > 1),
r AS (SELECT email, valor FROM c WHERE valor >= 2 ORDER BY valor DESC, email LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY valor DESC, email) AS INTEGER) AS rank, email, CAST(valor AS BIGINT) AS qtd_cnpjs FROM r
