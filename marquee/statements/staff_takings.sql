-- What each staff member took from :period_start up to, but not including, :period_end.
SELECT
  s.staff_id,
  coalesce(p.payments, 0) AS payments,
  CAST(coalesce(p.total, 0) AS DECIMAL(20, 2)) AS total
FROM IDENTIFIER(:schema || '.staff') AS s
LEFT JOIN (
  SELECT staff_id, count(*) AS payments, sum(amount) AS total
  FROM IDENTIFIER(:schema || '.payment')
  WHERE payment_date >= :period_start AND payment_date < :period_end
  GROUP BY staff_id
) AS p ON p.staff_id = s.staff_id
