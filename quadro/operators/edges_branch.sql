-- Edges from every branch row to every head-office row of its root.
SELECT 'PJ_' || b.cnpj_basico || b.cnpj_ordem || b.cnpj_dv AS id1,
       'PJ_' || h.cnpj_basico || h.cnpj_ordem || h.cnpj_dv AS id2,
       'filial' AS descricao, 'estabelecimento' AS comentario
FROM estabelecimentos b JOIN estabelecimentos h
  ON h.cnpj_basico = b.cnpj_basico AND b.matriz_filial = '2' AND h.matriz_filial = '1'
