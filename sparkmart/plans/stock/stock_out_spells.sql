-- Stock-outs before 2024-07-01 with the units sold and expected in them.
WITH daily AS (
  SELECT master_id, inventory_date AS day, max(daily_total_quantity) <= 0 AS out
  FROM fact_inventory_history WHERE inventory_date < DATE '2024-07-01' AND daily_total_quantity IS NOT NULL GROUP BY 1, 2
), numbered AS (
  SELECT *, count(*) FILTER (NOT out) OVER (PARTITION BY master_id ORDER BY day) AS refills FROM daily
), spells AS (
  SELECT master_id, min(day) AS started_on,
    (SELECT min(day) FROM daily d WHERE d.master_id = n.master_id AND NOT d.out AND d.day > max(n.day)) AS restocked_on
  FROM numbered n WHERE out GROUP BY master_id, refills
), units AS (
  SELECT master_id, order_purchased_on AS day, sum(item_quantity_4er * shipping_probability) AS units
  FROM dm_fact_sales_b2c JOIN dim_products USING (item_variation_id) GROUP BY 1, 2
), sold AS (
  SELECT s.*, coalesce(restocked_on, DATE '2024-07-01') AS until,
    coalesce(sum(units) FILTER (day < started_on AND day >= started_on - 28), 0) AS earlier,
    coalesce(sum(units) FILTER (day >= started_on AND day < coalesce(restocked_on, DATE '2024-07-01')), 0) AS sold
  FROM spells s LEFT JOIN units u ON u.master_id = s.master_id GROUP BY ALL
)
SELECT master_id, started_on, restocked_on, (until - started_on)::INT AS days_out,
  earlier::DOUBLE / 28 * (until - started_on) AS expected_units, sold::DECIMAL(38,4) AS items_sold,
  greatest(earlier::DOUBLE / 28 * (until - started_on) - sold::DOUBLE, 0) AS lost_units
FROM sold
