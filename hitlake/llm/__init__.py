"""Preparing text corpora for training language models.

Each module is one operation on a DataFrame of documents or pages: finding
benchmark leaks, repeated lines, near copies and repeated passages, telling
languages apart, searching, sharding, scanning for secrets, packing token
sequences and extracting the main text of web pages. ``jobs`` applies them to
the tables of a catalog. The rest of the library does not depend on them.
"""
