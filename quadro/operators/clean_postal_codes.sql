-- Postal codes: digits only, valid only when exactly eight remain.
SELECT row_id, cep_encontrado,
  CASE WHEN length(regexp_replace(cep_encontrado, '[^0-9]', '', 'g')) = 8
       THEN regexp_replace(cep_encontrado, '[^0-9]', '', 'g') END AS cep
FROM cep_linhas
