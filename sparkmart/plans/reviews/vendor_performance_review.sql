-- Business days to ship per fulfilment vendor and month, and the change from the month before.
WITH po AS (
  SELECT DISTINCT purchase_ordr_id, ordr_id, purchase_ordr_date, purchase_ordr_status_id
  FROM purchase_ordr_item WHERE purchase_ordr_status_id IN ('COMPL', 'SHIPD')
),
d AS (
  SELECT l.fulfillment_vendor_id, CAST(date_trunc('month', s.shipment_date) AS DATE) AS month,
    CAST(p.purchase_ordr_date AS DATE) - DATE '1970-01-05' AS na, CAST(s.shipment_date AS DATE) - DATE '1970-01-05' AS nb
  FROM ordr_item l
  JOIN ordr_shipment_item s ON s.ordr_id = l.ordr_id AND s.ordr_item_id = l.ordr_item_id
  JOIN po p ON p.ordr_id = l.ordr_id
  JOIN product_variant v ON v.variant_id = l.variant_id
  WHERE s.shipment_date IS NOT NULL AND p.purchase_ordr_date IS NOT NULL
),
n AS (
  SELECT *, 5 * floor(nb / 7) + least(((nb % 7) + 7) % 7, 5) - 5 * floor(na / 7) - least(((na % 7) + 7) % 7, 5) AS days FROM d
),
m AS (
  SELECT CAST(fulfillment_vendor_id AS BIGINT) AS vendor, month, count(*) AS shipped_lines, avg(days) AS mean_days,
    median(days) AS median_days, count(*) FILTER (days > 7) / count(*) AS slow_share
  FROM n GROUP BY 1, 2
)
SELECT m.vendor AS fulfillment_vendor_id, strftime(m.month, '%Y-%m') AS year_month, m.shipped_lines, m.mean_days, m.median_days,
  m.slow_share, m.mean_days - b.mean_days AS mean_change
FROM m LEFT JOIN m b ON b.vendor IS NOT DISTINCT FROM m.vendor AND b.month + INTERVAL 1 MONTH = m.month
