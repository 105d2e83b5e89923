"""Cleansing rules as `Column -> Column` functions.

They use built-in Spark expressions and never raise on invalid data, whether or not ANSI mode is
enabled.
"""
