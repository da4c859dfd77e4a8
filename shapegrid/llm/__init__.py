"""Operators that prepare a text corpus for training language models.

Each takes and returns DataFrames and reads only the columns listed in its docstring, so other input
columns never collide with its own. ``queries`` applies them to the tables in a data directory. Nothing
else in the library depends on this package.
"""
