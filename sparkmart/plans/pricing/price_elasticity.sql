-- Within-ASIN least-squares slope of log units on log price, per category.
WITH weekly AS (
  SELECT product_asin, date_trunc('week', order_purchased_on) AS week, sum(item_quantity_4er) AS units,
    ln(sum(item_revenue_gross)::DOUBLE / sum(item_quantity_4er)) AS x, ln(sum(item_quantity_4er)) AS y
  FROM dm_fact_sales_b2c JOIN dim_products USING (item_variation_id)
  WHERE product_asin IS NOT NULL AND item_quantity_4er > 0 AND item_revenue_gross > 0
  GROUP BY 1, 2
), centred AS (
  SELECT product_asin, x - avg(x) OVER (PARTITION BY product_asin) AS x, y - avg(y) OVER (PARTITION BY product_asin) AS y FROM weekly
), newest AS (
  SELECT product_asin, category_level_1 FROM dim_products
  QUALIFY row_number() OVER (PARTITION BY product_asin ORDER BY item_created_at DESC NULLS FIRST, item_variation_id DESC) = 1
)
SELECT category_level_1, count(DISTINCT product_asin) AS asins, count(*) AS asin_weeks,
  CASE WHEN sum(x * x) > 1e-12 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN newest USING (product_asin) GROUP BY 1
