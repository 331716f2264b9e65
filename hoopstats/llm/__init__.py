"""Text preprocessing for LLM training: extraction, filtering, deduplication, decontamination and tokenisation.

Operators that add columns overwrite any input column with the same name and preserve all others.
"""

from hoopstats.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
