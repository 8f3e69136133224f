SELECT turbine_id, model_id, rated_power, curve_mw
FROM turbine_registry JOIN turbine_models USING (model_id)
WHERE isfinite(rated_power) AND rated_power > 0
