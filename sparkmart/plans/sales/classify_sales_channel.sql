-- Main, detailed and detailed-country platform of each distinct referrer group and name.
SELECT g AS order_referrer_grouping, n AS order_referrer_name,
  CASE
    WHEN g IN ('Webshop Country1', 'Webshop Country2') THEN 'D2C'
    WHEN g IN ('Amazon', 'Amazon DE', 'Amazon ES', 'Amazon IT', 'Amazon FR', 'Amazon NL', 'Amazon SE', 'Amazon PL',
               'Pan-EU', 'Marketplace Partner') THEN 'Marketplace'
    WHEN g = 'B2B' THEN 'B2B-Retail'
    WHEN lower(g) LIKE '%china%' THEN 'China'
    ELSE 'Other' END AS main_platform,
  CASE
    WHEN g IN ('Webshop Country1', 'Webshop Country2') THEN g
    WHEN g IN ('Amazon DE', 'Amazon') THEN 'Amazon DE'
    WHEN g LIKE 'Amazon%' THEN 'Amazon Pan-EU'
    WHEN g IN ('Marketplace Partner', 'B2B') THEN g
    WHEN g LIKE '%China%' THEN 'China'
    ELSE 'Other' END AS platform_detailed,
  CASE
    WHEN g IN ('Webshop Country1', 'Webshop Country2') THEN g
    WHEN n IN ('Amazon FBA Germany', 'Amazon Germany') THEN 'Amazon DE'
    WHEN n = 'Amazon FBA Italy' THEN 'Amazon IT'
    WHEN n = 'Amazon FBA Spain' THEN 'Amazon ES'
    WHEN n = 'Amazon FBA France' THEN 'Amazon FR'
    WHEN n = 'Amazon FBA Netherlands' THEN 'Amazon NL'
    WHEN n = 'Amazon FBA Sweden' THEN 'Amazon SW'
    WHEN n = 'Amazon FBA Poland' THEN 'Amazon PO'
    WHEN n = 'Marketplace Partner' THEN n
    WHEN g = 'B2B' THEN 'B2B'
    WHEN g LIKE '%China%' THEN 'China'
    ELSE 'Other' END AS platform_detailed_country
FROM (SELECT DISTINCT order_referrer_grouping AS g, order_referrer_name AS n FROM dm_fact_sales_b2c)
