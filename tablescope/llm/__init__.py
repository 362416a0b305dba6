"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator: functions that take and return DataFrames.  ``queries``
applies them with production settings to the tables of a folder.
"""
