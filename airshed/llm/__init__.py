"""Prepare text corpora for language-model training: extract, filter, deduplicate, tokenize, pack.

Document tables have an integer `doc_id` and a `text` column. All operators treat null text as
empty and invalid UTF-8 bytes as U+FFFD. Texts are always read in full.
"""
