-- 100 equal-width bins per numeric measure; last bin closed; constant column in bin 1 only.
WITH long0 AS (
  SELECT 'shop_days' AS table_name, 'Number_of_Customers_Per_Day' AS column_name, CAST(Number_of_Customers_Per_Day AS DOUBLE) AS v FROM shop_days
  UNION ALL
  SELECT 'shop_days' AS table_name, 'Average_Order_Value' AS column_name, CAST(Average_Order_Value AS DOUBLE) AS v FROM shop_days
  UNION ALL
  SELECT 'shop_days' AS table_name, 'Operating_Hours_Per_Day' AS column_name, CAST(Operating_Hours_Per_Day AS DOUBLE) AS v FROM shop_days
  UNION ALL
  SELECT 'shop_days' AS table_name, 'Number_of_Employees' AS column_name, CAST(Number_of_Employees AS DOUBLE) AS v FROM shop_days
  UNION ALL
  SELECT 'shop_days' AS table_name, 'Marketing_Spend_Per_Day' AS column_name, CAST(Marketing_Spend_Per_Day AS DOUBLE) AS v FROM shop_days
  UNION ALL
  SELECT 'shop_days' AS table_name, 'Location_Foot_Traffic' AS column_name, CAST(Location_Foot_Traffic AS DOUBLE) AS v FROM shop_days
  UNION ALL
  SELECT 'shop_days' AS table_name, 'Daily_Revenue' AS column_name, CAST(Daily_Revenue AS DOUBLE) AS v FROM shop_days
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'longitude' AS column_name, CAST(longitude AS DOUBLE) AS v FROM housing_blocks
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'latitude' AS column_name, CAST(latitude AS DOUBLE) AS v FROM housing_blocks
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'housing_median_age' AS column_name, CAST(housing_median_age AS DOUBLE) AS v FROM housing_blocks
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'total_rooms' AS column_name, CAST(total_rooms AS DOUBLE) AS v FROM housing_blocks
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'total_bedrooms' AS column_name, CAST(total_bedrooms AS DOUBLE) AS v FROM housing_blocks
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'population' AS column_name, CAST(population AS DOUBLE) AS v FROM housing_blocks
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'households' AS column_name, CAST(households AS DOUBLE) AS v FROM housing_blocks
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'median_income' AS column_name, CAST(median_income AS DOUBLE) AS v FROM housing_blocks
  UNION ALL
  SELECT 'housing_blocks' AS table_name, 'median_house_value' AS column_name, CAST(median_house_value AS DOUBLE) AS v FROM housing_blocks
),
long AS (SELECT * FROM long0 WHERE v IS NOT NULL AND NOT isnan(v)),
ranges AS (
  SELECT table_name, column_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 100 AS w
  FROM long GROUP BY table_name, column_name
),
near AS (
  SELECT l.table_name, l.column_name, l.v, r.lo, r.w,
         CASE WHEN r.w > 0 THEN CAST(floor((l.v - r.lo) / r.w) AS BIGINT) + 1 ELSE 1 END AS k
  FROM long l JOIN ranges r USING (table_name, column_name)
),
binned AS (
  SELECT table_name, column_name,
         CASE WHEN w > 0 THEN least(k + CAST(v >= lo + k * w AS INT) - CAST(v < lo + (k - 1) * w AS INT), 100) ELSE 1 END AS bin
  FROM near
),
counts AS (SELECT table_name, column_name, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (
  SELECT r.table_name, r.column_name, r.lo, r.w, b.bin
  FROM ranges r, (SELECT range AS bin FROM range(1, 101)) b
  WHERE r.w > 0 OR b.bin = 1
)
SELECT g.table_name, g.column_name, CAST(g.bin AS INTEGER) AS bin,
       g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c USING (table_name, column_name, bin)
