"""Operators for preparing language-model training data.

Each module holds one operator as a function over DataFrames, and the job that
applies it to a folder of tables with production parameters.
"""
