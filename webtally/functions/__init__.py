"""Column expressions built from Spark's built-in functions.

All of them stay inside the JVM and whole-stage code generation; none is a
Python UDF.
"""
