-- The valid readings that the maker's curve covers, with the power it expects.
SELECT *,
       curve_mw[floor(wind_speed)::INT + 1] AS below,
       curve_mw[ceil(wind_speed)::INT + 1] AS above,
       below + (above - below) * (wind_speed - floor(wind_speed)) AS expected_power
FROM silver_valid_readings JOIN rated_turbines USING (turbine_id)
WHERE isfinite(below) AND isfinite(above)
