"""Text corpus preprocessing for language model training.

A *document* is a row with an integer `doc_id` and a string `text`. Operators read only those two
columns. Other columns may have any name, and the `drop_*` functions pass them through unchanged.
Null text is always treated as an empty string, and empty input produces an empty result. Nothing
else in the library depends on this package.
"""
