"""Column-level functions: cleansing rules, time parsing and fact measures.

Everything here returns a ``Column`` built from built-in Spark SQL functions, so it stays
inside whole-stage code generation.
"""
