-- The first five shop days in id order.
SELECT * FROM shop_days ORDER BY shop_day_id LIMIT 5
