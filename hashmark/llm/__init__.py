"""Operators that turn crawled documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- operators return one row per input row, so duplicates are preserved and empty input gives empty output;
- null text is treated as an empty string, and malformed UTF-8 as U+FFFD;
- each text is loaded in full, so task memory scales with the longest text;
- other columns are ignored, and any with the same name as an output column is overwritten.
"""
