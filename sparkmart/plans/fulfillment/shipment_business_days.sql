-- Business days between creation and dispatch of every shipment row.
-- wd(x) counts Monday-to-Friday dates from Monday 1970-01-05 up to, not including, date(x).
WITH s AS (
  SELECT ordr_shipment_id, ordr_item_id, create_date, shipment_date,
         CAST(create_date AS DATE) - DATE '1970-01-05' AS na,
         CAST(shipment_date AS DATE) - DATE '1970-01-05' AS nb
  FROM ordr_shipment_item
)
SELECT ordr_shipment_id, ordr_item_id, create_date, shipment_date,
       CAST((5 * floor(nb / 7) + least(((nb % 7) + 7) % 7, 5))
          - (5 * floor(na / 7) + least(((na % 7) + 7) % 7, 5)) AS INTEGER) AS business_days
FROM s
