"""Byte-pair encoding and decoding, with a memory-mapped lexicon of the corpus's frequent words."""
