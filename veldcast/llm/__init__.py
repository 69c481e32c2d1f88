"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns
are carried or ignored, never confused with working columns) and returns a
DataFrame.  Nothing else in the library depends on this subpackage.
"""
