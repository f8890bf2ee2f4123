-- Every logged shared-phone lookup with the sites linked to it.
WITH e AS (SELECT row_number() OVER () AS rid, * FROM estabelecimentos),
p AS (
  SELECT rid, cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, situacao_cadastral, 1 AS slot, ddd1 || ' ' || telefone1 AS raw FROM e
  UNION ALL SELECT rid, cnpj_basico || cnpj_ordem || cnpj_dv, situacao_cadastral, 2, ddd2 || ' ' || telefone2 FROM e
  UNION ALL SELECT rid, cnpj_basico || cnpj_ordem || cnpj_dv, situacao_cadastral, 3, ddd_fax || ' ' || fax FROM e),
q AS (SELECT *, trim(regexp_replace(raw, '\s+', ' ', 'g')) AS t FROM p),
n AS (
  SELECT rid, cnpj, situacao_cadastral, slot, CASE
    WHEN raw = '' OR raw = '0 0' THEN ''
    WHEN regexp_full_match(right(t, 7), '0000000|1111111|2222222|3333333|4444444|5555555|6666666|7777777|8888888|9999999') THEN ''
    WHEN strpos(t, ' ') > 0 THEN CASE
      WHEN length(replace(substr(t, strpos(t, ' ') + 1), ' ', '')) < 4 THEN ''
      ELSE right(substr(t, 1, strpos(t, ' ') - 1), 2) || ' ' || replace(substr(t, strpos(t, ' ') + 1), ' ', '') END
    WHEN length(t) >= 9 THEN t ELSE '' END AS telefone
  FROM q),
k AS (SELECT cnpj, situacao_cadastral, telefone
      FROM (SELECT DISTINCT rid, cnpj, situacao_cadastral, telefone FROM n WHERE telefone <> '')),
c AS (SELECT telefone, count_if(situacao_cadastral = '02') AS valor FROM k GROUP BY telefone HAVING valor > 1),
l AS (SELECT k.cnpj, k.telefone FROM k JOIN c USING (telefone)),
d AS (SELECT DISTINCT regexp_replace(param, '[^0-9]', '', 'g') AS dg FROM acessos
      WHERE endpoint = '/api/cruzamentos/telefones/compartilhados' AND param IS NOT NULL),
pq AS (SELECT substr(dg, 1, 2) || ' ' || substr(dg, 3) AS raw, trim(regexp_replace(substr(dg, 1, 2) || ' ' || substr(dg, 3), '\s+', ' ', 'g')) AS t FROM d),
pr AS (SELECT DISTINCT CASE
    WHEN raw = '' OR raw = '0 0' THEN ''
    WHEN regexp_full_match(right(t, 7), '0000000|1111111|2222222|3333333|4444444|5555555|6666666|7777777|8888888|9999999') THEN ''
    WHEN strpos(t, ' ') > 0 THEN CASE
      WHEN length(replace(substr(t, strpos(t, ' ') + 1), ' ', '')) < 4 THEN ''
      ELSE right(substr(t, 1, strpos(t, ' ') - 1), 2) || ' ' || replace(substr(t, strpos(t, ' ') + 1), ' ', '') END
    WHEN length(t) >= 9 THEN t ELSE '' END AS telefone FROM pq)
SELECT pr.telefone, CAST(count(l.cnpj) AS BIGINT) AS total, coalesce(list_sort(list(l.cnpj) FILTER (WHERE l.cnpj IS NOT NULL)), []::VARCHAR[]) AS cnpjs
FROM pr LEFT JOIN l ON l.telefone = pr.telefone GROUP BY pr.telefone
