-- Probability-weighted product, fulfilment and referrer-fee costs per day and item.
SELECT order_purchased_on, item_variation_id,
  CAST(sum(unit_cost * item_quantity_4er * shipping_probability) AS DECIMAL(38,6)) AS product_cost,
  CAST(sum(fulfillment_cost * shipping_probability) AS DECIMAL(38,6)) AS fulfillment_cost,
  CAST(sum(referrer_fee * shipping_probability) AS DECIMAL(38,6)) AS sales_fee_cost
FROM dm_fact_sales_b2c
GROUP BY order_purchased_on, item_variation_id
