"""Simple, unoptimized pure-Python reference implementations for testing the library.

They share no code with the library and use the standard `email`, `html` and `csv` parsers in
place of its custom expressions.
"""
