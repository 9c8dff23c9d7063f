"""Preparation of training text: extraction, filtering, deduplication, mixing
and tokenisation of document collections.

Nothing outside this subpackage imports it."""
