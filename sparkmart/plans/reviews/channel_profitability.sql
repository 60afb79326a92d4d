-- Expected revenue, costs and contribution per month and platform; each ad row counts once.
WITH sold AS (
  SELECT strftime(order_purchased_on, '%Y-%m') AS year_month, order_referrer_grouping AS g, *
  FROM dm_fact_sales_b2c
  WHERE order_purchased_on >= DATE '2021-04-01' AND order_purchased_on < DATE '2024-07-01'
),
both_sides AS (
  SELECT year_month,
    CASE WHEN g IN ('Webshop Country1', 'Webshop Country2') THEN 'D2C'
      WHEN g IN ('Amazon', 'Amazon DE', 'Amazon ES', 'Amazon IT', 'Amazon FR', 'Amazon NL', 'Amazon SE', 'Amazon PL',
                 'Pan-EU', 'Marketplace Partner') THEN 'Marketplace'
      WHEN g = 'B2B' THEN 'B2B-Retail'
      WHEN lower(g) LIKE '%china%' THEN 'China'
      ELSE 'Other' END AS main_platform,
    item_revenue_net * shipping_probability AS net, unit_cost * item_quantity_4er * shipping_probability AS product,
    fulfillment_cost * shipping_probability AS fulfilment, referrer_fee * shipping_probability AS fee, NULL AS ads
  FROM sold
  UNION ALL
  SELECT strftime(date, '%Y-%m'), CASE WHEN cost_platform = 'AMAZON' THEN 'Marketplace' ELSE 'D2C' END, NULL, NULL, NULL, NULL, spend
  FROM fact_aggregated_costs
  WHERE date >= DATE '2021-04-01' AND date < DATE '2024-07-01' AND cost_type = 'Marketing' AND spend > 0
    AND cost_platform IN ('AMAZON', 'MICROSOFT', 'GOOGLE', 'FACEBOOK') AND campaign_name IS NOT NULL
    AND NOT regexp_matches(lower(campaign_name), 'test|brand|video')
),
m AS (
  SELECT year_month, main_platform, coalesce(sum(net), 0) AS net_revenue, coalesce(sum(product), 0) AS product_cost,
    coalesce(sum(fulfilment), 0) AS fulfillment_cost, coalesce(sum(fee), 0) AS sales_fee_cost, coalesce(sum(ads), 0) AS marketing_cost
  FROM both_sides GROUP BY 1, 2
),
c AS (SELECT *, net_revenue - product_cost - fulfillment_cost - sales_fee_cost - marketing_cost AS contribution FROM m)
SELECT *, contribution::DOUBLE / nullif(net_revenue, 0)::DOUBLE AS contribution_margin,
  net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (PARTITION BY year_month), 0)::DOUBLE AS revenue_share
FROM c
