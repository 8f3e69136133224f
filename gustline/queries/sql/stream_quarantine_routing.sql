SELECT * EXCLUDE (is_valid), if(is_valid, 'valid', 'quarantine') AS destination
FROM split_samples
