-- Probability-weighted revenue, VAT and units per day and item.
SELECT order_purchased_on, item_variation_id,
  CAST(sum(item_revenue_gross * shipping_probability) AS DECIMAL(38,6)) AS gross_revenue,
  CAST(sum(item_revenue_net * shipping_probability) AS DECIMAL(38,6)) AS net_revenue,
  CAST(sum(item_revenue_net * (1 - shipping_probability)) AS DECIMAL(38,6)) AS cancelled_net_revenue,
  CAST(sum(item_revenue_gross * shipping_probability - item_revenue_net * shipping_probability) AS DECIMAL(38,6)) AS VAT,
  CAST(sum(item_quantity_4er * shipping_probability) AS DECIMAL(38,4)) AS items_sold,
  CAST(sum(CASE WHEN item_quantity_4er = 0 THEN 1.04
                WHEN item_quantity_4er IS NULL THEN NULL
                ELSE item_quantity_4er * (1 - shipping_probability) END) AS DECIMAL(38,4)) AS cancelled_items_sold
FROM dm_fact_sales_b2c
GROUP BY order_purchased_on, item_variation_id
