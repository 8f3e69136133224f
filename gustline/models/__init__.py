"""Models trained on validated readings, each with its own training and scoring job."""
