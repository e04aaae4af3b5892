"""Preparing text corpora for language-model training: cleaning, removing repeats, counting and packing."""
