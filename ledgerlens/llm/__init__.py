"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- words are delimited by ASCII whitespace;
- null text is treated as empty, and texts are never truncated;
- added columns overwrite input columns of the same name, and all other columns are preserved;
- empty input produces an empty result with the usual schema.
"""
