"""Generic DataFrame transformations with no football-specific logic.

Column names are interpolated into SQL expressions, so they must be plain identifiers.
"""
