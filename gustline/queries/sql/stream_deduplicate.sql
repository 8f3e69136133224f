SELECT * FROM deduplicate_samples
