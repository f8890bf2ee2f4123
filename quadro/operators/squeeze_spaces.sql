-- Site complements with white-space runs (Unicode white space listed
-- explicitly) collapsed to one space and trimmed; NULL gives ''.
WITH t AS (
  SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj,
         regexp_replace(complemento, '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS c
  FROM estabelecimentos)
SELECT cnpj, coalesce(regexp_replace(c, '^ | $', '', 'g'), '') AS complemento FROM t
