-- Every cleaned housing row, ocean proximity as four indicators, with derived features.
SELECT * EXCLUDE (ocean_proximity),
       (ocean_proximity = 'INLAND')::INT AS "ocean_proximity_INLAND", (ocean_proximity = 'ISLAND')::INT AS "ocean_proximity_ISLAND",
       (ocean_proximity = 'NEAR BAY')::INT AS "ocean_proximity_NEAR_BAY", (ocean_proximity = 'NEAR OCEAN')::INT AS "ocean_proximity_NEAR_OCEAN",
       ln(1 + median_house_value) AS median_house_value_log, ln(1 + housing_median_age) AS housing_median_age_log,
       CASE WHEN total_rooms = 0 THEN NULL ELSE total_bedrooms / total_rooms END AS bedrooms_per_room,
       CASE WHEN households = 0 THEN NULL ELSE total_rooms / households END AS rooms_per_household
FROM (
SELECT * FROM housing_blocks
WHERE block_id IS NOT NULL AND ocean_proximity IS NOT NULL
  AND NOT isnan(coalesce(longitude, 'NaN')) AND NOT isnan(coalesce(latitude, 'NaN'))
  AND NOT isnan(coalesce(housing_median_age, 'NaN')) AND NOT isnan(coalesce(total_rooms, 'NaN'))
  AND NOT isnan(coalesce(total_bedrooms, 'NaN')) AND NOT isnan(coalesce(population, 'NaN'))
  AND NOT isnan(coalesce(households, 'NaN')) AND NOT isnan(coalesce(median_income, 'NaN'))
  AND NOT isnan(coalesce(median_house_value, 'NaN'))
)
