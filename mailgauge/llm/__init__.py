"""Operators that turn raw text, web pages and embeddings into training data for language models.

Each module or subpackage implements one DataFrame-to-DataFrame operator, and ``queries`` applies
them to a directory of tables. Nothing else in the library depends on this package.

Unless documented otherwise, operators treat null text as empty, produce a result for each duplicate
row, and allow duplicate or missing ids. Output columns overwrite input columns of the same name;
unrelated columns do not affect the result.
"""
