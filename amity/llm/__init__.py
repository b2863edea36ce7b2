"""Preparing text for language-model training: cleaning, de-duplicating, scanning, mixing, formatting."""
