"""Operators that prepare text corpora for training language models: near-duplicate removal,
quality, toxicity and language labels, URL reputation, token counts, source mixing and packing.

Every operator takes DataFrames and column names and returns DataFrames; the jobs over a folder
of tables are in :mod:`eventide.llm.jobs`."""
