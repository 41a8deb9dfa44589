"""Jobs that prepare text, web pages and embeddings for training language models."""
