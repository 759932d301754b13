"""Column expressions: validation, hashing, parsing and text rules.

Everything here returns a pyspark Column built from built-in functions, so the
expressions run inside whole-stage code generation on the executors.
"""
