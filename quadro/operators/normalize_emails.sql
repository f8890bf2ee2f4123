-- Site e-mails: trimmed, one pair of quotes dropped, lower-cased; '' without '@'.
WITH t AS (
  SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj,
         regexp_replace(regexp_replace(regexp_replace(coalesce(correio_eletronico, ''), '^\s+|\s+$', '', 'g'),
                                       '^''', ''), '''$', '') AS e
  FROM estabelecimentos)
SELECT cnpj, CASE WHEN contains(e, '@') THEN lower(e) ELSE '' END AS email FROM t
