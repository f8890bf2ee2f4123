-- Each site row's normalised e-mail, when it has one.
WITH t AS (
  SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, situacao_cadastral,
         regexp_replace(regexp_replace(regexp_replace(coalesce(correio_eletronico, ''), '^\s+|\s+$', '', 'g'),
                                       '^''', ''), '''$', '') AS e
  FROM estabelecimentos),
k AS (SELECT cnpj, situacao_cadastral, lower(e) AS email FROM t WHERE contains(e, '@'))
SELECT cnpj, situacao_cadastral, email FROM k
