"""Preparing text for language-model training: one module per operator.

Every operator is a function on DataFrames.  ``jobs`` applies them to the
``documents`` table of a folder with production settings.
"""
