"""Column expressions: JSON access, text cleanup, instants and marketplace recodes.

All of them are built-in Spark expressions, so they stay JVM-side and inside
whole-stage code generation; none is a Python UDF.
"""
