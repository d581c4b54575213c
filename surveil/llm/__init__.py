"""Operators that turn raw text corpora into language-model training data."""
