"""Preparation of text corpora for training language models.

One module per operator; each works on DataFrames of any size, and the small
``*_documents`` functions apply them to a folder's ``documents`` table.
Python workers need this package on their path (``--py-files`` on a cluster).
"""
