"""Generic DataFrame operators: top-1 per key, upserts, history, keys and checks.

They take column names and know nothing about curricula.
"""
