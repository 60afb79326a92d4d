-- Main, detailed and detailed-country platform of each planned sales channel.
SELECT c AS sales_channel,
  CASE
    WHEN c IN ('Webshop Country1', 'Webshop Country2') THEN 'D2C'
    WHEN c IN ('Amazon DE', 'Amazon ES', 'Amazon FR', 'Amazon IT', 'Marketplace Partner', 'Pan-EU') THEN 'Marketplace'
    WHEN c = 'B2B' THEN 'B2B-Retail'
    WHEN c = 'TMALL' THEN 'China'
    ELSE 'Other' END AS main_platform,
  CASE
    WHEN c IN ('Webshop Country1', 'Webshop Country2') THEN c
    WHEN c IN ('Amazon DE', 'Amazon') THEN 'Amazon DE'
    WHEN c LIKE 'Amazon%' THEN 'Amazon Pan-EU'
    WHEN c IN ('Marketplace Partner', 'B2B') THEN c
    WHEN c = 'TMALL' THEN 'China'
    ELSE 'Other' END AS platform_detailed,
  CASE
    WHEN c IN ('Webshop Country1', 'Webshop Country2', 'Amazon DE', 'Amazon IT', 'Marketplace Partner', 'B2B') THEN c
    WHEN c = 'Amazon SP' THEN 'Amazon ES'
    WHEN c = 'TMALL' THEN 'China'
    ELSE 'Other' END AS platform_detailed_country
FROM (SELECT DISTINCT sales_channel AS c FROM planned_sold_units)
