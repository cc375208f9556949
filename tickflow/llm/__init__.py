"""Training-data operators: what a text corpus needs between crawl and tokens.

Language identification, near-duplicate removal, benchmark decontamination,
privacy sanitisation, quality scoring, tokenisation, web archives, host
filters, exact vector search and token record files.  Every operator takes
and returns DataFrames; ``queries`` applies them to a data folder.
"""
