-- Row counts of the four loaded tables (nothing dropped or de-duplicated).
SELECT 'empresas' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM empresas
UNION ALL SELECT 'estabelecimentos', count(*) FROM estabelecimentos
UNION ALL SELECT 'socios', count(*) FROM socios
UNION ALL SELECT 'simples', count(*) FROM simples
