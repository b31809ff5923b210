"""Preparing text corpora for language-model training: filtering, deduplication, search, tokenising and packing.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is
treated as empty. Columns added by an operator replace input columns of the same name. ``README.md`` in this directory
describes each operator and how it scales.
"""
