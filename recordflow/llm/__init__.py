"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface, and a job ``(spark, folder) ->
DataFrame`` that applies it to a whole table.
"""
