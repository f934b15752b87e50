"""Text-corpus operators for preparing language-model training data.

Each module holds one operator and, at its end, the job that applies it to a
folder of source tables.  Nothing outside this package depends on it.
"""
