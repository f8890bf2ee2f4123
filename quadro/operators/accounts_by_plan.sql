-- Accounts in total and on each plan.
SELECT CAST(count(*) AS BIGINT) AS total_usuarios, CAST(count_if(is_active = 0) AS BIGINT) AS plano_gratuito,
       CAST(count_if(is_active = 1) AS BIGINT) AS plano_pago, CAST(count_if(is_active = 2) AS BIGINT) AS plano_ilimitado
FROM usuarios
