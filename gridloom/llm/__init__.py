"""Operators that turn raw web text into a training corpus for language models."""
