-- Share capital: comma read as the decimal point; anything else is NULL.
WITH t AS (
  SELECT cnpj_basico, regexp_replace(replace(capital_social_str, ',', '.'), '^\s+|\s+$', '', 'g') AS v
  FROM empresas)
SELECT cnpj_basico,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(v AS DECIMAL(18, 2)) END AS capital_social
FROM t
