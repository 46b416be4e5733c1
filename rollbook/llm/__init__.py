"""Preparation of language-model training data: cleaning, dedup, chat, archives, tokens."""
