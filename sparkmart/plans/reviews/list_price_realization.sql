-- Revenue against list prices per ASIN, week and platform.
WITH s AS (
  SELECT order_purchased_on AS day, item_variation_id, item_quantity_4er AS units, item_revenue_gross AS gross,
    CASE WHEN order_referrer_grouping IN ('Webshop Country1', 'Webshop Country2') THEN 'D2C' ELSE 'Marketplace' END AS main_platform
  FROM dm_fact_sales_b2c
  WHERE item_quantity_4er > 0 AND item_revenue_gross IS NOT NULL
    AND order_referrer_grouping IN ('Webshop Country1', 'Webshop Country2', 'Amazon', 'Amazon DE', 'Amazon ES', 'Amazon IT',
      'Amazon FR', 'Amazon NL', 'Amazon SE', 'Amazon PL', 'Pan-EU', 'Marketplace Partner')
),
r AS (
  SELECT s.*, p.product_asin, CASE WHEN main_platform = 'D2C' THEN l.list_price_d2c ELSE l.list_price END AS price
  FROM s JOIN dim_products p USING (item_variation_id)
  LEFT JOIN (SELECT DISTINCT * FROM dim_product_pricing) l ON l.product_asin = p.product_asin AND l.pricing_date = s.day
  WHERE p.product_asin IS NOT NULL
)
SELECT strftime(date_trunc('week', day), '%Y-%m-%d') AS week_ISO, product_asin, main_platform, sum(units)::BIGINT AS units,
  coalesce(sum(units) FILTER (price IS NOT NULL), 0)::BIGINT AS priced_units, coalesce(sum(price * units), 0) AS list_value,
  coalesce(sum(gross) FILTER (price IS NOT NULL), 0) AS gross_revenue,
  coalesce(sum(gross) FILTER (price IS NOT NULL), 0)::DOUBLE / nullif(sum(price * units), 0)::DOUBLE AS realized_share
FROM r GROUP BY 1, 2, 3
