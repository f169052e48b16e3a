"""Preparing text for language-model training: cleaning, filtering, de-duplication, scoring and mixing of documents."""
