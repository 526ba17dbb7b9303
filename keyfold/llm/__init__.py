"""Preparing text corpora for language-model training.

One module per operation (toxicity, perplexity, source mixing, web archives,
near duplicates, token storage, benchmark decontamination, personal data,
quality, document signatures); ``queries`` applies each to stored tables.
"""
