-- Partner and representative ids masked to their middle digits.
SELECT cnpj_basico,
  CASE length(cnpj_cpf_socio) WHEN 11 THEN '***' || substr(cnpj_cpf_socio, 4, 6) || '**'
       WHEN 14 THEN '***' || substr(cnpj_cpf_socio, 7, 3) || '**' ELSE cnpj_cpf_socio END AS cnpj_cpf_socio,
  CASE length(representante_legal) WHEN 11 THEN '***' || substr(representante_legal, 4, 6) || '**'
       WHEN 14 THEN '***' || substr(representante_legal, 7, 3) || '**' ELSE representante_legal END
    AS representante_legal
FROM socios
