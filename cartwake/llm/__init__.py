"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, archiving and search.

Document operators take a DataFrame with `doc_id` and `text` columns. Null text is treated as empty, text is never
truncated, and other columns may have any name. The rest of the library does not depend on this package.
"""
