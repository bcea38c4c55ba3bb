"""Text corpus preparation for language model training. See ``README.md`` in this folder for a guide.

Nothing else in the library imports this subpackage.
"""
