"""Exact and approximate binary classification metrics, computed per group.

The input is a DataFrame with `y_true`, `y_score` and grouping keys such as run and split. Most functions take it as
*class counts*: the keys, a `score`, and `n_high` and `n_low`, the number of rows with that score labelled 1 and 0.
"""
