"""Operators that prepare a text corpus for training language models.

Documents have the columns ``doc_id`` and ``text``; web pages have ``page_id``, ``url`` and
``html``. The rest of railtally doesn't depend on this package.
"""
