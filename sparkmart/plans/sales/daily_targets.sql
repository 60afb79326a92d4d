-- Planned units per day, brand, channel and ASIN of the chosen plan version.
WITH daily AS (
  SELECT date, brand, sales_channel, asin, CAST(sum(sold_units) AS BIGINT) AS target_units
  FROM planned_sold_units
  WHERE plan_version = '2024-05-17' AND date < DATE '2024-07-01'
    AND sales_channel IN ('Amazon DE', 'Amazon ES', 'Webshop Country1', 'Webshop Country2', 'Marketplace Partner')
  GROUP BY date, brand, sales_channel, asin
)
SELECT * FROM daily
