-- The load's reference rows: load date (2024-07-01 in the example run),
-- input row counts, and this library's version and backend text.
SELECT 'data_importacao' AS referencia, '01/07/2024' AS valor
UNION ALL SELECT 'total_empresas', CAST(count(*) AS VARCHAR) FROM empresas
UNION ALL SELECT 'total_estabelecimentos', CAST(count(*) AS VARCHAR) FROM estabelecimentos
UNION ALL SELECT 'total_socios', CAST(count(*) AS VARCHAR) FROM socios
UNION ALL SELECT 'versao', 'quadro 0.1'
UNION ALL SELECT 'backend', 'Apache Spark (Parquet)'
