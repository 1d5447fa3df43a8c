"""Operators that prepare text for language-model training: de-duplication, screening,
benchmark decontamination, source mixing, chat formatting and vector search."""
