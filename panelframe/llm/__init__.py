"""Preparing text and vector corpora for training language models.

One module per operation.  Each holds a general operator (DataFrame in,
DataFrame out) and a thin query that applies it to a whole table.
"""
