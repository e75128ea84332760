"""Batch operators: DataFrame in, DataFrame out, over a `Store`."""
