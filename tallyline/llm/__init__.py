"""Text corpus preprocessing for language model training.

The operators take DataFrames with `doc_id` and `text` columns, or `url` for web pages. `jobs` runs
each operator on the tables in a data directory. Nothing else in the library depends on this package.
"""
