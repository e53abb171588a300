"""Preparing text corpora for language-model training: Spark jobs over tables of documents,
web pages and embeddings."""
