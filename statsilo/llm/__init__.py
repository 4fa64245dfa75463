"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to whole tables. Nothing else in the library imports this package.
"""
