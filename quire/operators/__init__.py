"""DataFrame operators, from chunking and indexing to search, generation and evaluation."""
