-- Items in stock at warehouse 2356 and not parked there get (0, 1).
SELECT DISTINCT item_id AS variantId, CAST(0 AS INTEGER) AS newIsMin, CAST(1 AS INTEGER) AS NewOssMin
FROM item_supplier
WHERE supplier_id = 2356 AND quantity_available > 0 AND sort_priority < 80
