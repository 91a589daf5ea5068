"""Reference implementations that compute each query's expected output row by row in plain Python.

These are independent of Spark and the library. Each function takes a :class:`SampleDataset` and returns rows as tuples.
"""
