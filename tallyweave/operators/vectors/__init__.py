"""Cosine similarity operators: vector hashing, similarity joins, and nearest-neighbour search and prediction."""
