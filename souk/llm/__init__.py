"""Operators that prepare text for training language models.

Each module holds one operator; :mod:`souk.llm.jobs` applies them to whole
tables of a folder.
"""
