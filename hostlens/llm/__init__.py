"""Preparation of training text: cleaning, de-duplication, tokens."""
