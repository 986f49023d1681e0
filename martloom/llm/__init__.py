"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. All operators follow these rules:

- Null text is treated as empty, and an empty corpus produces an empty result.
- Extra columns do not affect an operator. If they are passed through, output columns overwrite any of the same name.
- Operators that compare or look up documents first apply `corpus.deduplicate_by_key`, which drops rows with a null
  id and keeps one row per id. Other operators process each row independently.
- A task holds a few megabytes of text in memory at a time, or a single document if that is larger.
"""
