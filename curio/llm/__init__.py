"""Operators that prepare text for language-model training.

Each module holds one operator as plain functions from DataFrames to a
DataFrame, and one job function ``(spark, root)`` that applies it to the
stored tables below ``root``.
"""
