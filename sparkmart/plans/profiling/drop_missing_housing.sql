-- Housing rows with no NULL or NaN in any column.
SELECT * FROM housing_blocks
WHERE block_id IS NOT NULL AND ocean_proximity IS NOT NULL
  AND NOT isnan(coalesce(longitude, 'NaN')) AND NOT isnan(coalesce(latitude, 'NaN'))
  AND NOT isnan(coalesce(housing_median_age, 'NaN')) AND NOT isnan(coalesce(total_rooms, 'NaN'))
  AND NOT isnan(coalesce(total_bedrooms, 'NaN')) AND NOT isnan(coalesce(population, 'NaN'))
  AND NOT isnan(coalesce(households, 'NaN')) AND NOT isnan(coalesce(median_income, 'NaN'))
  AND NOT isnan(coalesce(median_house_value, 'NaN'))
