"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with a ``text`` column. Unless documented otherwise, they
preserve all input rows and columns and append their output columns, replacing any of the same name.
Null text is treated as an empty string, duplicate rows get no special handling, and empty input
produces empty output. Nothing else in the library depends on this package.
"""
