"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with `doc_id` and `text` columns, plus any others. All operators treat null text as empty,
decode invalid UTF-8 as U+FFFD, and define a *word* as a sequence of characters delimited by ASCII whitespace. Each
operator documents how it handles null ids, duplicate rows and empty input.

Nothing else in the library depends on this package.
"""
