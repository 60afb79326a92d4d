-- Positive marketing spend of product campaigns on the four ad platforms.
WITH ads AS (
  SELECT date, asin, merchant_customer_id, cost_platform, campaign_name, clicks, impressions, conversions,
         spend, conversions_value,
         CASE WHEN cost_platform = 'AMAZON' THEN 'Marketplace' ELSE 'D2C' END AS main_platform
  FROM fact_aggregated_costs
  WHERE date >= DATE '2021-04-01' AND date < DATE '2024-07-01'
    AND cost_type = 'Marketing' AND spend > 0
    AND cost_platform IN ('AMAZON', 'MICROSOFT', 'GOOGLE', 'FACEBOOK')
    AND campaign_name IS NOT NULL
    AND lower(campaign_name) NOT LIKE '%test%'
    AND lower(campaign_name) NOT LIKE '%brand%'
    AND lower(campaign_name) NOT LIKE '%video%'
)
SELECT * FROM ads
