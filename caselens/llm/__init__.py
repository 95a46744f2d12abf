"""Preparation of text corpora for language-model training: near duplicates,
mixing, quality, decontamination, sharding, language, secrets, scoring and
main-text extraction."""
