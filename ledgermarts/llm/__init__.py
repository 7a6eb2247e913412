"""Preparing text corpora for language-model training: one module per operator.

Every operator takes DataFrames, keeps the heavy work in Spark stages of
bounded size, and returns a DataFrame. ``queries`` applies them to staged
tables; nothing outside this subpackage depends on it.
"""
