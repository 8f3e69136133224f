SELECT * EXCLUDE (date) FROM imputed_samples
