"""Preparation of text corpora for language-model training.

Tables are `documents` (doc_id, text, lang, source, n_chars), `pages`
(page_id, url, html), `benchmark` (item_id, text) and `labels` (doc_id,
quality, toxic). Every operator takes DataFrames and works on whole texts; a
null text counts as empty. Nothing outside this package imports it.
"""
