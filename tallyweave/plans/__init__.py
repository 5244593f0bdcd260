"""Query plan utilities shared by the operators: checkpoints, size-aware joins, bounded tiles and Arrow batches."""
