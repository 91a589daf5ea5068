"""Row-level expressions composed from Spark's built-in functions.

Most helpers take and return Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``expr``.
A large expression then needs a single JVM call instead of one call per node, which matters because
streaming jobs rebuild their plans for every micro-batch.
"""
