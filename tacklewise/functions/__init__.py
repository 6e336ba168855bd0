"""Column expressions.

Each function takes a column name or SQL expression and returns a ``Column`` composed of built-in
functions. None of them raises on malformed input, regardless of ANSI mode.
"""
