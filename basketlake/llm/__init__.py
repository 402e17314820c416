"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` or ``pages`` table;
:mod:`basketlake.llm.jobs` runs them with production settings over a data folder.
Python code runs in Spark's workers, so the package must be importable there.
"""
