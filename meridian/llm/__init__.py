"""Jobs that prepare text, vectors and URLs for training language models."""
