"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; web page
operators take ``page_id``, ``url`` and ``html``. Unless documented otherwise:

- null text is treated as an empty string, and empty input produces empty output;
- each input row produces one output row, so duplicate rows are preserved;
- rows with the same id but different text are separate documents that tie in the ordering;
- a null ``doc_id`` sorts last;
- extra columns are ignored or passed through, and overwritten by output columns of the same name.

Intermediate results are checkpointed under ``spark.checkpoint.dir``, so losing an executor only
reruns its active tasks. Task memory is bounded by a few megabytes of text, or by the longest text.
"""
