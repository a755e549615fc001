"""Text corpus preparation for language model training: deduplicate, filter, label and mix."""
