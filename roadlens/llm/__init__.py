"""Training-corpus operators: tokens, duplicates, quality, mixing, packing, toxicity and page text.

Each module holds one operator that works on any DataFrame with an id and a
text column; ``queries`` applies them to a folder of tables.
"""
