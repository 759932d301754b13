"""Preparation of text corpora for language-model training: quality filtering,
duplicate removal, decontamination, page text, archives, token files and packing.

Every operator takes DataFrames and returns DataFrames.  Null texts count as
empty, only the named id and text columns are read, and other columns of the
input never reach an operator's own working columns.
"""
