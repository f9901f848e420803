-- Missing values per landed column, only columns with any.
WITH c AS (SELECT count(*) FILTER (WHERE row_id IS NULL) AS row_id, count(*) FILTER (WHERE week IS NULL) AS week, count(*) FILTER (WHERE center_id IS NULL) AS center_id, count(*) FILTER (WHERE meal_id IS NULL) AS meal_id, count(*) FILTER (WHERE checkout_price IS NULL OR isnan(checkout_price)) AS checkout_price, count(*) FILTER (WHERE base_price IS NULL OR isnan(base_price)) AS base_price, count(*) FILTER (WHERE emailer_for_promotion IS NULL) AS emailer_for_promotion, count(*) FILTER (WHERE homepage_featured IS NULL) AS homepage_featured, count(*) FILTER (WHERE is_holiday IS NULL) AS is_holiday, count(*) FILTER (WHERE promotion_type IS NULL) AS promotion_type, count(*) FILTER (WHERE num_orders IS NULL OR isnan(num_orders)) AS num_orders, count(*) FILTER (WHERE avg_temperature IS NULL OR isnan(avg_temperature)) AS avg_temperature, count(*) FILTER (WHERE precipitation IS NULL OR isnan(precipitation)) AS precipitation, count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at, count(*) FILTER (WHERE source_file IS NULL) AS source_file FROM weekly_orders),
l AS (UNPIVOT c ON row_id, week, center_id, meal_id, checkout_price, base_price, emailer_for_promotion, homepage_featured, is_holiday, promotion_type, num_orders, avg_temperature, precipitation, loaded_at, source_file INTO NAME column_name VALUE nulls)
SELECT column_name, nulls FROM l WHERE nulls > 0
