"""TF-IDF feature extraction, with text search and prediction built on top of it."""
