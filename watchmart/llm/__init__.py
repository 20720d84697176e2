"""LLM training data preparation: filtering, deduplication, decontamination, packing and file formats.

Operators take a DataFrame with an integer `doc_id` and a `text` column (web pages: `page_id`, `url` and `html`).
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. Text of any length is processed without truncation.
- An empty DataFrame produces an empty result with the usual schema.
- Extra columns are ignored, regardless of their names.
- Row-level operators return a result for every row, even if its ID is null or duplicated. Operators that compare or
  order documents drop rows with a null ID and deduplicate by ID, keeping the lexicographically greatest text.
"""
