-- Municipality codes whose upper-cased name contains each logged name probe.
WITH p AS (SELECT DISTINCT upper(param) AS probe FROM acessos
           WHERE endpoint = '/api/cnpj/municipio/{nome}' AND param IS NOT NULL)
SELECT DISTINCT p.probe, c.codigo FROM p JOIN codigos c
  ON c.tabela = 'municipio' AND upper(c.descricao) LIKE '%' || p.probe || '%'
