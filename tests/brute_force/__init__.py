"""Brute-force, pure Python reference implementations that run bar by bar and share no code with the library.

Rows are dictionaries, and timestamps are epoch microseconds.
"""
