"""Text corpus preparation for LLM training. The rest of the library does not depend on it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise,
they preserve all rows and columns and add their own columns, overwriting any with the same name.
Null text is treated as empty, duplicate rows get identical results, and empty input yields no rows.
"""
