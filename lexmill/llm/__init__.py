"""Operators that prepare training data for language models.

Unless documented otherwise, operators treat null text as empty, never truncate text, treat
duplicate rows as separate documents and return empty output for empty input. Added columns
replace input columns of the same name, and all other columns pass through.
"""
