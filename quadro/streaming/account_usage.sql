-- Each account with its plan label, confirmation flag, latest daily and
-- monthly usage (from the quota fold) and creation time.
WITH RECURSIVE
req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS copy
                 FROM acessos WHERE starts_with(endpoint, '/api/')) WHERE copy = 1),
j AS (
  SELECT r.request_id, r.user_email, r.endpoint, CAST(r.cost AS BIGINT) AS cost, r.ts, a.is_active AS plan,
         CASE WHEN a.is_active = 0 THEN strftime(r.ts, '%Y-%m-%d')
              WHEN a.is_active IN (1, 2) THEN strftime(r.ts, '%Y-%m') END AS periodo
  FROM req r LEFT JOIN usuarios a ON a.email = r.user_email),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY user_email, periodo ORDER BY ts, request_id) AS n,
         CASE plan WHEN 0 THEN 50 WHEN 1 THEN 3000 ELSE -1 END AS lim,
         (plan <> 0 OR endpoint = '/api/cnpj/{cnpj}') AS allowed
  FROM j WHERE periodo IS NOT NULL),
fold AS (
  SELECT user_email, periodo, n, request_id,
         allowed AND (lim < 0 OR cost <= lim) AS accepted,
         CASE WHEN allowed AND (lim < 0 OR cost <= lim) THEN cost ELSE 0 END AS uso
  FROM seq WHERE n = 1
  UNION ALL
  SELECT s.user_email, s.periodo, s.n, s.request_id,
         s.allowed AND (s.lim < 0 OR f.uso + s.cost <= s.lim),
         f.uso + CASE WHEN s.allowed AND (s.lim < 0 OR f.uso + s.cost <= s.lim) THEN s.cost ELSE 0 END
  FROM fold f JOIN seq s ON s.user_email = f.user_email AND s.periodo = f.periodo AND s.n = f.n + 1),
decided AS (
  SELECT f.request_id, f.user_email, f.uso, j.ts FROM fold f JOIN j USING (request_id)),
last AS (
  SELECT user_email, arg_max(uso, (ts, request_id)) AS uso FROM decided GROUP BY user_email)
SELECT u.id, u.email,
  CASE u.is_active WHEN 0 THEN 'Gratuito' WHEN 1 THEN 'Pago' WHEN 2 THEN 'Ilimitado'
       ELSE 'Desconhecido (' || coalesce(CAST(u.is_active AS VARCHAR), 'None') || ')' END AS plano,
  coalesce(u.email_confirmed = 1, false) AS confirmado,
  CAST(CASE WHEN u.is_active = 0 THEN coalesce(l.uso, 0) ELSE 0 END AS BIGINT) AS uso_diario,
  CAST(CASE WHEN u.is_active IN (1, 2) THEN coalesce(l.uso, 0) ELSE 0 END AS BIGINT) AS uso_mensal,
  u.created_at
FROM usuarios u LEFT JOIN last l ON l.user_email = u.email
