-- Rows of each code table present in the landed codes.
SELECT tabela, CAST(count(*) AS BIGINT) AS rows FROM codigos GROUP BY tabela
