"""Text corpus preprocessing for language model training.

The operators take DataFrames of *documents*, with an integer ``doc_id``, a ``text`` column and any
additional columns. The rest of the library does not depend on this package.
"""
