"""LLM training data preparation: extract, filter, deduplicate, decontaminate and tokenise.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns and
follows these conventions:

* It returns one row per input row, adding its output columns to the input columns and overwriting any
  with the same name. Empty input produces empty output.
* Null text is treated as empty. Texts are processed whole, so a task's longest text must fit in memory.
* Every row is a document, even if its id is null or duplicated, so a duplicate row is handled like any
  other duplicate document. Where order matters, rows are sorted by id (nulls last), then by text.
"""
