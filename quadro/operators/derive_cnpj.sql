-- Site id: plain concatenation of root, order and check digits.
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj
FROM estabelecimentos
