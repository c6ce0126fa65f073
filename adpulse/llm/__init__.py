"""Operators for building language-model training data from text tables.

Nothing else in the package imports this subpackage.
"""
