"""Operators that prepare text corpora for language-model training: filtering, deduplication,
decontamination, formatting, token counting and mixing."""
