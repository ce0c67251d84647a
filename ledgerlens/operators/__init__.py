"""DataFrame transformations.

Each requires only the columns it uses, and accepts either raw or cleaned text and dates. Unless
documented otherwise, rows are not deduplicated and null join keys never match.
"""
