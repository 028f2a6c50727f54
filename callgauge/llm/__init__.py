"""Jobs that prepare a text corpus for training a language model: extracting, filtering, deduplicating, tokenizing."""
