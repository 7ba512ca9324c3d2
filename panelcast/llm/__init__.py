"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface; ``jobs`` holds the
ready-made jobs that run them over a folder of stored tables.
"""
