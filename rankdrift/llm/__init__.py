"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Text operators take a DataFrame with ``doc_id`` and ``text``. Other columns pass through unchanged,
unless an output column of the same name overwrites them.
"""
