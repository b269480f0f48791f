"""ML models trained on warehouse data. Each model is fitted, saved to a path, and loaded from there for inference."""
