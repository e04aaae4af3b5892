"""Column expressions: classification rules, bins, labels, parsing, text and colours.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation.
"""
