-- Summary statistics of each numeric measure over its non-null values.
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
long AS (SELECT table_name, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM long0)
SELECT table_name, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long
GROUP BY table_name, column_name
