"""Scalar expressions that use only Spark built-in functions.

The cleaning rules in `casts` and `text` take and return SQL expression strings, so the same definition works in
both `selectExpr` and catalog view definitions.
"""
