-- Typed site ids: digits only, left-padded to 14; longer gives NULL.
WITH t AS (
  SELECT request_id, param, regexp_replace(param, '[^0-9]', '', 'g') AS d
  FROM acessos WHERE contains(endpoint, '{cnpj}'))
SELECT request_id, param, CASE WHEN length(d) <= 14 THEN lpad(d, 14, '0') END AS cnpj FROM t
