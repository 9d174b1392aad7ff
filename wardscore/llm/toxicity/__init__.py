"""Toxicity scoring with a string-kernel support vector machine that is robust to obfuscated insults."""
