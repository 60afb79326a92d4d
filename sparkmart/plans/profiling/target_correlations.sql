-- Pearson correlation of each shop feature with daily revenue over complete pairs.
WITH f AS (
  SELECT *,
         80 * Number_of_Employees AS Labor_Spend_Per_Day,
         Daily_Revenue - 80 * Number_of_Employees - Marketing_Spend_Per_Day AS Profit_Per_Day,
         CASE WHEN Operating_Hours_Per_Day * Location_Foot_Traffic = 0 THEN NULL
              ELSE Number_of_Customers_Per_Day / (Operating_Hours_Per_Day * Location_Foot_Traffic) END AS Conversion_Rate
  FROM shop_days
)
  SELECT 'Number_of_Customers_Per_Day' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Number_of_Customers_Per_Day AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
UNION ALL
  SELECT 'Average_Order_Value' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Average_Order_Value AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
UNION ALL
  SELECT 'Operating_Hours_Per_Day' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Operating_Hours_Per_Day AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
UNION ALL
  SELECT 'Number_of_Employees' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Number_of_Employees AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
UNION ALL
  SELECT 'Marketing_Spend_Per_Day' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Marketing_Spend_Per_Day AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
UNION ALL
  SELECT 'Location_Foot_Traffic' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Location_Foot_Traffic AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
UNION ALL
  SELECT 'Labor_Spend_Per_Day' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Labor_Spend_Per_Day AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
UNION ALL
  SELECT 'Profit_Per_Day' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Profit_Per_Day AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
UNION ALL
  SELECT 'Conversion_Rate' AS feature,
         CASE WHEN stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
               AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                                      * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)) END AS correlation
  FROM (SELECT CAST(Conversion_Rate AS DOUBLE) AS x, Daily_Revenue AS y FROM f)
