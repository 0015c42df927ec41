"""Scalar column functions.

They use only built-in Spark functions and return null for malformed input instead of raising,
even in ANSI mode.
"""
