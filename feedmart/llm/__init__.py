"""Jobs that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage.  Each module holds one
operator on DataFrames; ``jobs`` applies them to the stored corpus tables.
"""
