"""Jobs that train models on historical shop data, save them and score with the saved models."""
