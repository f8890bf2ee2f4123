-- Sites linked to each e-mail held by more than one active site row.
WITH t AS (
  SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, situacao_cadastral,
         regexp_replace(regexp_replace(regexp_replace(coalesce(correio_eletronico, ''), '^\s+|\s+$', '', 'g'),
                                       '^''', ''), '''$', '') AS e
  FROM estabelecimentos),
k AS (SELECT cnpj, situacao_cadastral, lower(e) AS email FROM t WHERE contains(e, '@')),
c AS (SELECT email, count_if(situacao_cadastral = '02') AS valor FROM k GROUP BY email HAVING valor > 1)
SELECT 'PJ_' || k.cnpj AS id1, 'EM_' || k.email AS id2, 'email' AS descricao, CAST(c.valor AS BIGINT) AS valor
FROM k JOIN c USING (email)
