-- Traffic per ASIN and week, and marketplace units sold on days with traffic.
WITH t AS (SELECT DISTINCT * FROM fact_asin_traffic WHERE sessions IS NOT NULL),
s AS (
  SELECT p.product_asin, f.order_purchased_on AS traffic_date, sum(f.item_quantity_4er * f.shipping_probability) AS units
  FROM dm_fact_sales_b2c f JOIN dim_products p USING (item_variation_id)
  WHERE f.order_referrer_grouping IN ('Amazon', 'Amazon DE', 'Amazon ES', 'Amazon IT', 'Amazon FR', 'Amazon NL', 'Amazon SE',
    'Amazon PL', 'Pan-EU', 'Marketplace Partner')
  GROUP BY 1, 2
)
SELECT strftime(date_trunc('week', t.traffic_date), '%Y-%m-%d') AS week_ISO, t.product_asin, sum(sessions)::BIGINT AS asin_sessions,
  coalesce(sum(page_views), 0)::BIGINT AS asin_page_views, coalesce(sum(units), 0) AS items_sold,
  coalesce(sum(units), 0)::DOUBLE / nullif(sum(sessions), 0)::DOUBLE AS units_per_session
FROM t LEFT JOIN s USING (product_asin, traffic_date)
GROUP BY 1, 2
