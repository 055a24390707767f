"""Normalisation of oblast names from source spellings to the canonical names stored in tables."""
