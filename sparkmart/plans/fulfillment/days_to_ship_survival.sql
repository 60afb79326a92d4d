-- Product-limit estimate of the share of lines shipped within n business days, per fulfilment vendor.
WITH lines AS (
  SELECT i.ordr_item_id, i.fulfillment_vendor_id, i.sale_date::DATE AS sold, min(s.shipment_date)::DATE AS sent
  FROM ordr_item i LEFT JOIN ordr_shipment_item s
    ON s.ordr_id = i.ordr_id AND s.ordr_item_id = i.ordr_item_id AND s.shipment_date < TIMESTAMP '2024-07-01'
  WHERE i.sale_date < TIMESTAMP '2024-07-01' AND ordr_type_id = 'ordr' AND ordr_item_status_id NOT IN ('CNCL', 'AWAIT', 'APPR')
  GROUP BY ALL
), waited AS (
  SELECT fulfillment_vendor_id AS vendor, sent IS NOT NULL AS shipped,
    (SELECT count(*) FROM range(0, coalesce(sent, DATE '2024-07-01') - sold) d(n) WHERE isodow(sold + n::INT) <= 5) AS days
  FROM lines
), events AS (
  SELECT vendor, days, count(*) AS shipped FROM waited WHERE shipped GROUP BY 1, 2
), risks AS (
  SELECT e.vendor, e.days, e.shipped, count(*) AS at_risk
  FROM events e JOIN waited w ON w.vendor IS NOT DISTINCT FROM e.vendor AND w.days >= e.days GROUP BY 1, 2, 3
)
SELECT vendor AS fulfillment_vendor_id, days::INT AS days, at_risk, shipped,
  1 - product(1 - shipped / at_risk) OVER (PARTITION BY vendor ORDER BY days) AS shipped_share
FROM risks
