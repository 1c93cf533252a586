"""Operators that prepare text for training language models. Nothing else in the library imports them.

All operators follow these conventions:

- Documents are rows with an integer id (``doc_id`` by default) and a ``text``.
- An operator reads only the specified columns, so other columns cannot collide with its internal ones.
- Texts are never truncated, and empty input produces empty output.
- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- A word is a run of characters other than ASCII whitespace.
- Intermediate results go to the shared checkpoint directory, so losing an executor only reruns its tasks.
"""
