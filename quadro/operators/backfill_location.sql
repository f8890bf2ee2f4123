-- Spreadsheet rows with city and state filled from their postal code.
WITH h AS (
  WITH r AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j
    FROM cep_respostas),
  s AS (
    SELECT *, coalesce(CASE provider
        WHEN 'viacep' THEN http_status = 200 AND j IS NOT NULL AND NOT json_exists(j, '$.erro')
        WHEN 'awesomeapi' THEN http_status = 200 AND j IS NOT NULL
                               AND NOT coalesce(json_type(j, '$.status') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                                AND CAST(json_extract(j, '$.status') AS DOUBLE) = 400, false)
        WHEN 'brasilapi' THEN http_status = 200 AND j IS NOT NULL
        ELSE false END, false) AS success
    FROM r),
  v AS (
    SELECT cep, provider, fetched_at, success,
      json_extract_string(j, CASE provider WHEN 'viacep' THEN '$.localidade' ELSE '$.city' END) AS cidade,
      json_extract_string(j, CASE provider WHEN 'viacep' THEN '$.uf' ELSE '$.state' END) AS uf,
      json_extract_string(j, CASE provider WHEN 'viacep' THEN '$.bairro' WHEN 'awesomeapi' THEN '$.district' ELSE '$.neighborhood' END) AS bairro,
      json_extract_string(j, CASE provider WHEN 'viacep' THEN '$.logradouro' WHEN 'awesomeapi' THEN '$.address' ELSE '$.street' END) AS logradouro,
      CASE provider WHEN 'viacep' THEN json_extract_string(j, '$.complemento') ELSE '' END AS complemento,
      CASE provider WHEN 'brasilapi' THEN '' ELSE json_extract_string(j, '$.ddd') END AS ddd
    FROM s)
  SELECT cep, provider, fetched_at, success,
    CASE WHEN success THEN coalesce(cidade, '') END AS cidade,
    CASE WHEN success THEN coalesce(uf, '') END AS uf,
    CASE WHEN success THEN coalesce(bairro, '') END AS bairro,
    CASE WHEN success THEN coalesce(logradouro, '') END AS logradouro,
    CASE WHEN success THEN coalesce(complemento, '') END AS complemento,
    CASE WHEN success THEN coalesce(ddd, '') END AS ddd
  FROM v
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cep ORDER BY
    CASE provider WHEN 'viacep' THEN 1 WHEN 'awesomeapi' THEN 2 WHEN 'brasilapi' THEN 3 ELSE 4 END,
    fetched_at DESC, cidade) AS n
  FROM h WHERE success),
resolved AS (
  SELECT c.cep, r.cep IS NOT NULL AS found, r.provider, r.cidade, r.uf, r.bairro, r.logradouro, r.complemento, r.ddd
  FROM (SELECT DISTINCT cep FROM cep_respostas) c LEFT JOIN ranked r ON r.cep = c.cep AND r.n = 1),
merged AS (
  SELECT cep, found, cidade, uf, bairro, logradouro, complemento, ddd, provider, 'cache' AS origem FROM cep_cache
  UNION ALL
  SELECT cep, found, cidade, uf, bairro, logradouro, complemento, ddd, provider, 'novo' FROM resolved
  WHERE cep NOT IN (SELECT cep FROM cep_cache)),
rows AS (
  SELECT *, cep_encontrado IS NOT NULL AND (cidade IS NULL OR uf IS NULL) AS eligible,
         CASE WHEN length(regexp_replace(cep_encontrado, '[^0-9]', '', 'g')) = 8
              THEN regexp_replace(cep_encontrado, '[^0-9]', '', 'g') END AS code
  FROM cep_linhas)
SELECT r.row_id,
  CASE WHEN r.eligible AND m.found THEN m.cidade ELSE r.cidade END AS cidade,
  CASE WHEN r.eligible AND m.found THEN m.uf ELSE r.uf END AS uf,
  CASE WHEN r.eligible AND m.found THEN m.provider WHEN r.eligible THEN 'NÃO ENCONTRADO' ELSE r.api_usada END AS api_usada
FROM rows r LEFT JOIN merged m ON m.cep = r.code
