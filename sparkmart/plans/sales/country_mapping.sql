-- Country code of each distinct referrer group and name.
SELECT g AS order_referrer_grouping, n AS order_referrer_name,
  CASE
    WHEN g IN ('Webshop Country1', 'Webshop Country2', 'Shopify') THEN 'DE'
    WHEN n IN ('Amazon FBA Germany', 'Amazon Germany', 'Amazon') THEN 'DE'
    WHEN n = 'Amazon FBA Italy' THEN 'IT'
    WHEN n = 'Amazon FBA Spain' THEN 'ES'
    WHEN n = 'Amazon FBA France' THEN 'FR'
    WHEN n = 'Amazon FBA Netherlands' THEN 'NL'
    WHEN n = 'Amazon FBA Sweden' THEN 'SW'
    WHEN n = 'Amazon FBA Poland' THEN 'PO'
    WHEN n = 'Marketplace Partner' THEN 'DE'
    WHEN g = 'B2B' THEN 'DE'
    WHEN g LIKE '%China%' THEN 'CH'
    ELSE 'Other' END AS country_code
FROM (SELECT DISTINCT order_referrer_grouping AS g, order_referrer_name AS n FROM dm_fact_sales_b2c)
