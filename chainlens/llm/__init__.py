"""Operators that prepare training text for language models.

Each module holds one operator as a function of DataFrames; ``queries`` applies them to
stored tables. Nothing else in the library imports this subpackage.
"""
