"""Neural networks that predict from a session's recent items whether it ends in a clickout.

Spark builds the tensors, shards them and averages the per-shard training results; NumPy runs the
mini-batch computations inside each task.
"""
