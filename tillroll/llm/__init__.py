"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator.  Operators take DataFrames with an id column and a
text column and do their work in Arrow batches inside Spark tasks, so memory is
bounded by a batch and a lost executor only repeats its own tasks.
``tillroll.llm.queries`` has the entry points over a folder of tables.
"""
