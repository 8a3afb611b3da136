"""Operators that prepare text for language-model training, each on whole tables."""
