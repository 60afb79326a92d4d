-- Orders, customers and new customers per month and referrer group.
SELECT strftime(order_purchased_on, '%Y-%m') AS year_month, order_referrer_grouping,
  count(DISTINCT order_id) AS orders_plenty_quantity,
  count(DISTINCT order_external_id) AS orders_external_quantity,
  count(DISTINCT customer_surrogate_key) AS customers_quantity,
  count(DISTINCT CASE WHEN is_existing_customer = false THEN customer_surrogate_key END) AS global_NC,
  count(DISTINCT CASE WHEN is_existing_customer_channel = false THEN customer_surrogate_key END) AS channel_NC,
  CAST(sum(CASE WHEN is_existing_customer = false THEN item_revenue_gross * shipping_probability ELSE 0 END) AS DECIMAL(38,6)) AS global_NC_gross_revenue,
  CAST(sum(CASE WHEN is_existing_customer_channel = false THEN item_revenue_gross * shipping_probability ELSE 0 END) AS DECIMAL(38,6)) AS channel_NC_gross_revenue,
  CAST(sum(CASE WHEN is_existing_customer = false THEN item_revenue_net * shipping_probability ELSE 0 END) AS DECIMAL(38,6)) AS global_NC_net_revenue,
  CAST(sum(CASE WHEN is_existing_customer_channel = false THEN item_revenue_net * shipping_probability ELSE 0 END) AS DECIMAL(38,6)) AS channel_NC_net_revenue
FROM dm_fact_sales_b2c
GROUP BY 1, 2
