-- Per master: first sale date in the twelve report channels before as_of, and the smallest
-- catalogue launch date among the rows of that day.
WITH s AS (
  SELECT f.order_purchased_on, p.master_id, p.product_launched_on
  FROM dm_fact_sales_b2c f
  LEFT JOIN dim_products p ON p.item_variation_id = f.item_variation_id
  WHERE f.order_referrer_grouping IN ('Webshop Country1', 'Webshop Country2', 'Amazon', 'Amazon DE', 'Amazon ES',
        'Amazon IT', 'Amazon FR', 'Amazon NL', 'Amazon SE', 'Amazon PL', 'Pan-EU', 'Marketplace Partner')
    AND f.order_purchased_on < DATE '2024-07-01'
),
firsts AS (SELECT master_id, min(order_purchased_on) AS calculated_launched_on FROM s GROUP BY master_id),
picked AS (
  SELECT f.master_id, f.calculated_launched_on, min(s.product_launched_on) AS product_launched_on
  FROM firsts f
  JOIN s ON s.master_id IS NOT DISTINCT FROM f.master_id AND s.order_purchased_on = f.calculated_launched_on
  GROUP BY f.master_id, f.calculated_launched_on
)
SELECT master_id, product_launched_on, calculated_launched_on,
       strftime(product_launched_on - CAST(isodow(product_launched_on) - 1 AS INTEGER), '%Y-%m-%d') AS product_launch_week,
       strftime(calculated_launched_on - CAST(isodow(calculated_launched_on) - 1 AS INTEGER), '%Y-%m-%d') AS calculated_launch_week
FROM picked
