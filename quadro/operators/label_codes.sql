-- Municipality, main activity and status reason labelled from the code tables.
WITH m AS (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'municipio' GROUP BY codigo),
     c AS (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'cnae' GROUP BY codigo),
     r AS (SELECT codigo, min(descricao) AS d FROM codigos WHERE tabela = 'motivo' GROUP BY codigo)
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj,
  CASE WHEN e.municipio IS NULL OR e.municipio = '' THEN NULL WHEN m.d IS NOT NULL THEN e.municipio || ' - ' || m.d ELSE e.municipio END AS municipio,
  CASE WHEN e.cnae_fiscal IS NULL OR e.cnae_fiscal = '' THEN NULL WHEN c.d IS NOT NULL THEN e.cnae_fiscal || ' - ' || c.d ELSE e.cnae_fiscal END AS cnae_fiscal,
  CASE WHEN e.motivo_situacao_cadastral IS NULL OR e.motivo_situacao_cadastral = '' THEN NULL
       WHEN r.d IS NOT NULL THEN e.motivo_situacao_cadastral || ' - ' || r.d ELSE e.motivo_situacao_cadastral END
    AS motivo_situacao_cadastral
FROM estabelecimentos e
LEFT JOIN m ON m.codigo = e.municipio
LEFT JOIN c ON c.codigo = e.cnae_fiscal
LEFT JOIN r ON r.codigo = e.motivo_situacao_cadastral
