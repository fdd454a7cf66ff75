"""Operators that turn crawled text into training data for language models.

Operators take *documents*: a DataFrame with an integer ``doc_id``, a string ``text`` and optional extra
columns. Unless documented otherwise, null text is treated as empty, duplicate rows produce duplicate
results, empty input produces empty output, and extra columns have no effect regardless of their names.
A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.

Nothing else in the library depends on this package.
"""
