"""Operators that prepare web text, embeddings and archives for language-model training."""
