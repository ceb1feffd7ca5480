"""Feature encoding, model training, evaluation and model storage."""
