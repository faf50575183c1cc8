"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator over a table of documents (or web pages):
quality rules, a compression-based quality classifier, near-duplicate and
repeated-passage removal, page text extraction, URL rules, source mixing,
sequence packing and document fingerprints. ``queries`` applies each of them
to a folder of Parquet tables.

Words are maximal runs of characters other than the ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return), which is
what ``bytes.split()`` returns for UTF-8 text.
"""
