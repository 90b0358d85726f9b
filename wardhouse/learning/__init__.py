"""Machine learning models trained on metric history and manually verified incidents."""
