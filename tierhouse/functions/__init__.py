"""Cleaning rules as Column-to-Column functions, made of built-in expressions only."""
