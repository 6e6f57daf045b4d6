"""Machine learning models trained on word counts and friend lists."""
