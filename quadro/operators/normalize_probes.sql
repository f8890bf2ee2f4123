-- Typed lookup values of the request log, cleaned by route.
WITH a AS (
  SELECT request_id, endpoint, param, regexp_replace(param, '[^0-9]', '', 'g') AS dg FROM acessos
  WHERE param IS NOT NULL AND (contains(endpoint, '{cnpj}') OR contains(endpoint, '/uf/')
        OR contains(endpoint, '/municipio/') OR contains(endpoint, 'cnae_')
        OR endpoint IN ('/api/cruzamentos/emails/compartilhados', '/api/cruzamentos/telefones/compartilhados',
                        '/api/cruzamentos/enderecos/compartilhados'))),
ph AS (
  SELECT *, substr(dg, 1, 2) || ' ' || substr(dg, 3) AS raw,
         trim(regexp_replace(substr(dg, 1, 2) || ' ' || substr(dg, 3), '\s+', ' ', 'g')) AS t FROM a)
SELECT request_id, endpoint, CASE
  WHEN contains(endpoint, '{cnpj}') THEN CASE WHEN length(dg) <= 14 THEN lpad(dg, 14, '0') END
  WHEN contains(endpoint, '/uf/') THEN regexp_replace(upper(param), '^\s+|\s+$', '', 'g')
  WHEN contains(endpoint, '/municipio/') THEN upper(param)
  WHEN contains(endpoint, 'cnae_') THEN CASE WHEN contains(param, '-')
       THEN regexp_replace(replace(split_part(param, ' ', 1), '-', ''), '^\s+|\s+$', '', 'g')
       ELSE regexp_replace(param, '^\s+|\s+$', '', 'g') END
  WHEN endpoint = '/api/cruzamentos/emails/compartilhados' THEN lower(regexp_replace(param, '^\s+|\s+$', '', 'g'))
  WHEN endpoint = '/api/cruzamentos/telefones/compartilhados' THEN CASE
    WHEN raw = '' OR raw = '0 0' THEN ''
    WHEN regexp_full_match(right(t, 7), '0000000|1111111|2222222|3333333|4444444|5555555|6666666|7777777|8888888|9999999') THEN ''
    WHEN strpos(t, ' ') > 0 THEN CASE
      WHEN length(replace(substr(t, strpos(t, ' ') + 1), ' ', '')) < 4 THEN ''
      ELSE right(substr(t, 1, strpos(t, ' ') - 1), 2) || ' ' || replace(substr(t, strpos(t, ' ') + 1), ' ', '') END
    WHEN length(t) >= 9 THEN t ELSE '' END
  ELSE param END AS probe
FROM ph
