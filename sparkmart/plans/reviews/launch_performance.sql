-- Units and revenue of each product family per week since its first sale.
WITH s AS (
  SELECT CAST(p.master_id AS BIGINT) AS master_id, f.order_purchased_on AS day, f.item_quantity_4er * f.shipping_probability AS units,
    f.item_revenue_net * f.shipping_probability AS net
  FROM dm_fact_sales_b2c f JOIN dim_products p USING (item_variation_id)
  WHERE p.master_id IS NOT NULL AND f.order_purchased_on < DATE '2024-07-01'
    AND f.order_referrer_grouping IN ('Webshop Country1', 'Webshop Country2', 'Amazon', 'Amazon DE', 'Amazon ES', 'Amazon IT', 'Amazon FR', 'Amazon NL', 'Amazon SE', 'Amazon PL', 'Pan-EU', 'Marketplace Partner')
),
launches AS (SELECT master_id, min(day) AS launched_on FROM s GROUP BY 1),
weeks AS (
  SELECT master_id, launched_on, unnest(range(0, (DATE '2024-06-30' - launched_on) // 7 + 1)) AS week FROM launches
),
weekly AS (
  SELECT w.master_id, w.week::INTEGER AS weeks_since_launch, w.launched_on,
    coalesce(sum(s.units), 0) AS items_sold, coalesce(sum(s.net), 0) AS net_revenue
  FROM weeks w LEFT JOIN s ON s.master_id = w.master_id AND (s.day - w.launched_on) // 7 = w.week
  GROUP BY 1, 2, 3
)
SELECT *, sum(net_revenue) OVER (PARTITION BY master_id ORDER BY weeks_since_launch) AS cumulative_net_revenue FROM weekly
