"""Operators that prepare text for training language models.

Each module holds one operator as a function of DataFrames and the job that
applies it to a folder of tables.  Nothing outside this package imports it.
"""
