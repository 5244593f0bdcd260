"""Linear regression on DataFrames with `features` and `label` columns.

Squared error depends on the data only through a small mergeable summary (a sufficient statistic). Spark computes it
in one pass, optionally per group. Any number of gradient steps, learning rates or folds then needs no further pass.
"""
