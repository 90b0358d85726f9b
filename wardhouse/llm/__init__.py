"""Operators that prepare training data for language models.

A *documents* DataFrame has a bigint `doc_id` and a string `text`. Both are nullable, and ids need not
be unique. Operators that return the input rows preserve all other columns, whatever their names, except
that an output column overwrites an input column of the same name. A *word* is a sequence of characters
other than ASCII whitespace.

Nothing else in Wardhouse imports this package.
"""
