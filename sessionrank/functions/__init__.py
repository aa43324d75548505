"""Column expressions and array helpers for processing Arrow batches."""
