"""Prepare text corpora for language-model training: filtering, deduplication, tokenising and packing.

Operators take DataFrames with an integer id (``doc_id``, ``page_id`` or ``vec_id``). Rows with a null id are
evaluated, stored and packed like any other. Deduplication skips them, because it uses id order to choose which
duplicate to keep. Reporting operators read only the columns they name, and filtering operators pass all other
columns through unchanged, so extra columns never cause name collisions. Empty input produces empty output. Nothing
else in the library depends on this package.
"""
