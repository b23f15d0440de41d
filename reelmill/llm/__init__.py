"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The
following rules apply to all operators, in addition to those in their own docstrings:

- Null text is treated as an empty string, and text is read in full regardless of length.
- Empty input produces an empty result with the normal output schema.
- Extra columns may have any name. Output columns overwrite input columns of the same name.
- Intermediate results are written as tables in the shared folder, so they survive executor loss.
"""
