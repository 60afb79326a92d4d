-- New customers of each month and how many of them buy in later months, before 2024-07-01.
WITH sold AS (
  SELECT customer_surrogate_key AS customer, date_trunc('month', order_purchased_on)::DATE AS month, item_revenue_net * shipping_probability AS net,
    min(date_trunc('month', order_purchased_on)::DATE) OVER (PARTITION BY customer_surrogate_key) AS first
  FROM dm_fact_sales_b2c WHERE customer_surrogate_key IS NOT NULL AND order_purchased_on < DATE '2024-07-01'
), sizes AS (SELECT first, count(DISTINCT customer) AS new_customers FROM sold GROUP BY 1),
months AS (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT strftime(z.first, '%Y-%m') AS first_month, datediff('month', z.first, m.month)::INT AS months_since, new_customers,
  count(DISTINCT customer) AS active_customers, count(DISTINCT customer) / new_customers AS retained_share,
  coalesce(sum(net), 0)::DECIMAL(38,6) AS net_revenue
FROM sizes z JOIN months m ON m.month >= z.first LEFT JOIN sold s ON s.first = z.first AND s.month = m.month
GROUP BY z.first, m.month, new_customers
