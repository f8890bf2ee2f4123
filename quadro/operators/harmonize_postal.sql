-- Provider responses mapped to one record, with each provider's success rule.
-- On success a missing key or a JSON null gives ''; any text stays as it is.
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
