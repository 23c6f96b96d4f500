"""Training-data operators: packing, quality, tokenization, near-duplicates, filters, privacy, archives.

Each module holds one operator with its own general interface;
``transitlake.llm.queries`` applies them to a folder of tables.
"""
