-- Expected net sales per month and product category against the forecast.
WITH sold AS (
  SELECT date_trunc('month', order_purchased_on)::DATE AS month, lower(trim(category_level_1)) AS category,
    sum(item_revenue_net * shipping_probability) AS sales_amount,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_surrogate_key) AS customers
  FROM dm_fact_sales_b2c LEFT JOIN dim_products USING (item_variation_id)
  WHERE order_purchased_on BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), planned AS (
  SELECT date_trunc('month', ForecastMonth)::DATE AS month, lower(trim(Category)) AS category, sum(ForecastAmount) AS forecast_amount
  FROM internet_sales_forecast
  WHERE year(ForecastMonth) BETWEEN 2022 AND 2024
  GROUP BY 1, 2
)
SELECT coalesce(s.month, p.month) AS month, coalesce(s.category, p.category) AS category,
  coalesce(sales_amount, 0)::DECIMAL(38,6) AS sales_amount, coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers,
  coalesce(forecast_amount, 0)::DECIMAL(28,2) AS forecast_amount,
  coalesce(sales_amount, 0)::DOUBLE / nullif(forecast_amount, 0)::DOUBLE AS attainment
FROM sold s FULL JOIN planned p ON s.month = p.month AND s.category IS NOT DISTINCT FROM p.category
