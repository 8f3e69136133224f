SELECT kept.*, kept.timestamp::DATE AS date, is_valid
FROM deduplicate_samples kept JOIN split_samples USING (sample_id)
