-- Ad costs per child ASIN, brand, platform and week; parent spend repeats per child.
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
),
bridge AS (SELECT DISTINCT parent_asin, product_asin AS child_asin, brand, merchant_customer_id FROM dim_products),
latest AS (
  SELECT product_asin, master_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_asin
                                 ORDER BY (item_created_at IS NULL) DESC, item_created_at DESC, item_variation_id DESC) AS rn
    FROM dim_products) WHERE rn = 1
),
rows AS (
  SELECT strftime(a.date, '%Y-%m') AS year_month,
         strftime(a.date - CAST(isodow(a.date) - 1 AS INTEGER), '%Y-%m-%d') AS week_ISO,
         b.brand AS brand_name, b.child_asin AS product_asin, l.master_id, a.main_platform,
         a.clicks, a.impressions, a.spend, a.conversions, a.conversions_value
  FROM ads a
  LEFT JOIN bridge b ON b.parent_asin = a.asin AND b.merchant_customer_id = a.merchant_customer_id
  LEFT JOIN latest l ON l.product_asin = b.child_asin
)
SELECT year_month, week_ISO, brand_name, product_asin, master_id, main_platform,
  CAST(CASE WHEN (brand_name = 'Brand A' AND product_asin IN ('B0XYZ12345', 'SKU1234567', 'B01ABC9999', 'SKU9876543'))
              OR (brand_name = 'Brand B' AND product_asin IN ('B0QRS67890', 'B07XYZ8888', 'B08ABC7777', 'B077DEF6666'))
       THEN 1 ELSE 0 END AS INTEGER) AS overstocked_flag,
  CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(spend) AS DECIMAL(28,2)) AS marketing_cost,
  CAST(sum(conversions) AS BIGINT) AS conversions_pixel,
  CAST(sum(conversions_value) AS DECIMAL(28,2)) AS conversions_value
FROM rows
GROUP BY year_month, week_ISO, brand_name, product_asin, master_id, main_platform
