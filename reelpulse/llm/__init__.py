"""Text preprocessing for LLM training: filtering, deduplication, archiving and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They read no other
columns unless documented, so additional columns may have any name. Null text is treated as empty,
and empty input produces empty output. Nothing outside this package depends on it.
"""
