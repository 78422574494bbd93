"""Training-data preparation for language models: deduplication, filters,
mixing, tokenisation and chat formatting over tables of documents."""
