-- Phone 1, phone 2 and fax of every site as canonical 'area number' text.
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
  FROM q)
SELECT max(cnpj) AS cnpj, max(CASE WHEN slot = 1 THEN telefone END) AS telefone1,
       max(CASE WHEN slot = 2 THEN telefone END) AS telefone2, max(CASE WHEN slot = 3 THEN telefone END) AS fax
FROM n GROUP BY rid
