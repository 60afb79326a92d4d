-- New customers and their expected net revenue as shares, per month and channel.
WITH m AS (
  SELECT strftime(order_purchased_on, '%Y-%m') AS year_month, order_referrer_grouping,
    count(DISTINCT customer_surrogate_key) AS customers,
    coalesce(sum(item_revenue_net * shipping_probability), 0) AS net_revenue,
    count(DISTINCT customer_surrogate_key) FILTER (NOT is_existing_customer) AS global_NC,
    count(DISTINCT customer_surrogate_key) FILTER (NOT is_existing_customer_channel) AS channel_NC,
    coalesce(sum(item_revenue_net * shipping_probability) FILTER (NOT is_existing_customer), 0) AS global_NC_net_revenue,
    coalesce(sum(item_revenue_net * shipping_probability) FILTER (NOT is_existing_customer_channel), 0) AS channel_NC_net_revenue
  FROM dm_fact_sales_b2c
  GROUP BY 1, 2
)
SELECT *,
  global_NC::DOUBLE / nullif(customers, 0) AS global_NC_share, channel_NC::DOUBLE / nullif(customers, 0) AS channel_NC_share,
  global_NC_net_revenue::DOUBLE / nullif(net_revenue, 0)::DOUBLE AS global_NC_revenue_share,
  channel_NC_net_revenue::DOUBLE / nullif(net_revenue, 0)::DOUBLE AS channel_NC_revenue_share
FROM m
