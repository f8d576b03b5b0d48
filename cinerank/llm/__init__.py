"""Training-data preparation for language models: cleaning, joining, searching, mixing, packing."""
