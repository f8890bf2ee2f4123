-- Secondary-activity lists as ordered arrays of labelled codes.
WITH c AS (
  SELECT map_from_entries(list(struct_pack(k := codigo, v := d))) AS m
  FROM (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'cnae' GROUP BY codigo))
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj,
  list_transform(
    list_filter(list_transform(string_split(e.cnae_fiscal_secundaria, ','),
                               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                lambda x: x <> ''),
    lambda x: coalesce(x || ' - ' || c.m[x], x)) AS cnae_fiscal_secundaria
FROM estabelecimentos e, c
