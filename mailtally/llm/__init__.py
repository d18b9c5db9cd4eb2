"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url`` and
``html``. Nothing else in the library depends on this package.
"""
