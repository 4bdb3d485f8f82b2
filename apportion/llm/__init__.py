"""Preparing text corpora for training: filters, de-duplication, mixing and tokenising.

Every operator takes and returns DataFrames.  The functions in
:mod:`apportion.llm.jobs` apply them to the tables of a folder.
"""
