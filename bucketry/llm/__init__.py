"""Preparing text corpora for language-model training: cleaning, deduplicating, mixing, packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where stated,
``source``) and works on whole texts; further columns are ignored. Nothing else in the library
depends on this subpackage.
"""
