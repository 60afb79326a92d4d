-- Mean same-day stock and weeks of inventory per master and week.
WITH j AS (
  SELECT p.master_id, f.order_purchased_on, f.item_quantity_4er * f.shipping_probability AS units, i.daily_total_quantity AS q
  FROM dm_fact_sales_b2c f
  LEFT JOIN dim_products p ON p.item_variation_id = f.item_variation_id
  LEFT JOIN fact_inventory_history i ON i.master_id = p.master_id AND i.inventory_date = f.order_purchased_on
),
g AS (
  SELECT master_id, strftime(order_purchased_on - CAST(isodow(order_purchased_on) - 1 AS INTEGER), '%Y-%m-%d') AS week_ISO,
         avg(q) AS mean_q, sum(units) AS units
  FROM j GROUP BY 1, 2
)
SELECT master_id, week_ISO,
       CAST(round(mean_q) AS DOUBLE) AS avg_available_qty,
       CAST(units AS DECIMAL(38,4)) AS items_sold,
       CAST(CASE WHEN mean_q = 0 OR units = 0 THEN NULL ELSE mean_q * 100 / CAST(units AS DOUBLE) END AS DOUBLE) AS weeks_of_inventory
FROM g
