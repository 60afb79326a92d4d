-- Distinct customers of every span of weeks.
WITH visits AS (
  SELECT DISTINCT customer_surrogate_key AS customer, date_trunc('week', order_purchased_on)::DATE AS week
  FROM dm_fact_sales_b2c WHERE customer_surrogate_key IS NOT NULL
), weeks AS (SELECT DISTINCT week FROM visits),
firsts AS (
  SELECT w.week AS first_week, customer, min(v.week) AS week FROM weeks w JOIN visits v ON v.week >= w.week GROUP BY 1, 2
), counted AS (SELECT first_week, week, count(*) AS n FROM firsts GROUP BY 1, 2)
SELECT strftime(a.week, '%Y-%m-%d') AS first_week, strftime(b.week, '%Y-%m-%d') AS last_week, sum(n)::BIGINT AS customers
FROM weeks a JOIN weeks b ON a.week <= b.week JOIN counted c ON c.first_week = a.week AND c.week <= b.week
GROUP BY 1, 2
