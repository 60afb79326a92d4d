-- Units sold and planned per week, channel and ASIN.
WITH planned AS (
  SELECT * FROM planned_sold_units
  WHERE plan_version = '2024-05-17' AND date < DATE '2024-07-01'
    AND sales_channel IN ('Amazon DE', 'Amazon ES', 'Webshop Country1', 'Webshop Country2', 'Marketplace Partner')
),
stacked AS (
  SELECT date AS day, sales_channel, asin AS product_asin, sold_units AS target, NULL AS sold FROM planned
  UNION ALL
  SELECT s.order_purchased_on, s.order_referrer_grouping, p.product_asin, NULL, s.item_quantity_4er * s.shipping_probability
  FROM dm_fact_sales_b2c s LEFT JOIN dim_products p USING (item_variation_id)
  WHERE s.order_purchased_on < DATE '2024-07-01' AND s.order_purchased_on >= (SELECT min(date) FROM planned)
    AND s.order_referrer_grouping IN ('Amazon DE', 'Amazon ES', 'Webshop Country1', 'Webshop Country2', 'Marketplace Partner')
)
SELECT strftime(date_trunc('week', day), '%Y-%m-%d') AS week_ISO, sales_channel, product_asin,
  coalesce(sum(target), 0)::BIGINT AS target_units, coalesce(sum(sold), 0) AS items_sold,
  coalesce(sum(sold), 0)::DOUBLE / nullif(sum(target), 0)::DOUBLE AS attainment
FROM stacked GROUP BY 1, 2, 3
