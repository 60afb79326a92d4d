-- Weekly planned units per channel and catalogue row of the plan's ASIN.
WITH daily AS (
  SELECT date, brand, sales_channel, asin, CAST(sum(sold_units) AS BIGINT) AS target_units
  FROM planned_sold_units
  WHERE plan_version = '2024-05-17' AND date < DATE '2024-07-01'
    AND sales_channel IN ('Amazon DE', 'Amazon ES', 'Webshop Country1', 'Webshop Country2', 'Marketplace Partner')
  GROUP BY date, brand, sales_channel, asin
),
rows AS (
  SELECT strftime(d.date, '%Y-%m') AS year_month,
         strftime(d.date - CAST(isodow(d.date) - 1 AS INTEGER), '%Y-%m-%d') AS week_ISO,
         d.brand AS brand_name, p.product_type, p.category_level_1, p.product_corner_type, p.product_title_quantity,
         p.product_title, p.quantity AS product_size_quantity, p.master_id, p.product_asin,
         CASE WHEN d.sales_channel IN ('Webshop Country1', 'Webshop Country2') THEN 'D2C'
              WHEN d.sales_channel IN ('Amazon DE', 'Amazon ES', 'Amazon FR', 'Amazon IT', 'Marketplace Partner', 'Pan-EU') THEN 'Marketplace'
              WHEN d.sales_channel = 'B2B' THEN 'B2B-Retail'
              WHEN d.sales_channel = 'TMALL' THEN 'China' ELSE 'Other' END AS main_platform,
         CASE WHEN d.sales_channel IN ('Webshop Country1', 'Webshop Country2') THEN d.sales_channel
              WHEN d.sales_channel IN ('Amazon DE', 'Amazon') THEN 'Amazon DE'
              WHEN d.sales_channel LIKE 'Amazon%' THEN 'Amazon Pan-EU'
              WHEN d.sales_channel IN ('Marketplace Partner', 'B2B') THEN d.sales_channel
              WHEN d.sales_channel = 'TMALL' THEN 'China' ELSE 'Other' END AS platform_detailed,
         CASE WHEN d.sales_channel IN ('Webshop Country1', 'Webshop Country2', 'Amazon DE', 'Amazon IT', 'Marketplace Partner', 'B2B') THEN d.sales_channel
              WHEN d.sales_channel = 'Amazon SP' THEN 'Amazon ES'
              WHEN d.sales_channel = 'TMALL' THEN 'China' ELSE 'Other' END AS platform_detailed_country,
         d.target_units
  FROM daily d
  LEFT JOIN dim_products p ON p.product_asin = d.asin
)
SELECT year_month, week_ISO, brand_name, product_type, category_level_1, product_corner_type, product_title_quantity,
       product_title, product_size_quantity, master_id, product_asin, main_platform, platform_detailed,
       platform_detailed_country, CAST(sum(target_units) AS BIGINT) AS target_units
FROM rows
GROUP BY ALL
