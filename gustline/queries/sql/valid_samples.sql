SELECT * FROM judged_samples WHERE is_valid
