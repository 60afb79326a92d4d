-- The last known list prices on each sale day of an ASIN.
WITH days AS (
  SELECT DISTINCT product_asin, order_purchased_on
  FROM dm_fact_sales_b2c JOIN dim_products USING (item_variation_id) WHERE product_asin IS NOT NULL
), shop AS (SELECT * FROM dim_product_pricing WHERE list_price IS NOT NULL),
d2c AS (SELECT * FROM dim_product_pricing WHERE list_price_d2c IS NOT NULL)
SELECT d.product_asin, order_purchased_on, max(s.list_price) AS list_price, max(s.pricing_date) AS list_price_date,
  max(w.list_price_d2c) AS list_price_d2c, max(w.pricing_date) AS list_price_d2c_date
FROM days d ASOF LEFT JOIN (SELECT DISTINCT product_asin, pricing_date, list_price FROM shop) s
  ON d.product_asin = s.product_asin AND d.order_purchased_on >= s.pricing_date
ASOF LEFT JOIN (SELECT DISTINCT product_asin, pricing_date, list_price_d2c FROM d2c) w
  ON d.product_asin = w.product_asin AND d.order_purchased_on >= w.pricing_date
GROUP BY 1, 2
