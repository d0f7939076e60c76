"""Operators that prepare a text corpus for language model training. See README.md in this directory."""
