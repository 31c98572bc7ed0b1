"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Unless documented otherwise, an operator returns every input row, including duplicates, with its output columns
added. Output columns overwrite input columns of the same name; all other columns pass through unchanged. Empty
input produces empty output, and texts are never truncated.
"""
