"""Text preprocessing for language model training: deduplication, filtering, scoring, counting and mixing.

Operators take a documents DataFrame with an integer ``doc_id`` and a string ``text``. Documents are keyed
by id and text hash, so a null or duplicate id never conflates two texts. Operators that return documents
pass all other columns through regardless of name, except that an output column overwrites an input column
of the same name. Operators that return a separate results table ignore other columns.
"""
