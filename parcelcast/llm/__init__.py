"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and read only the columns they name, so extra
input columns cannot collide with internal ones. Null text is always treated as an empty string. Nothing
else in the library depends on this subpackage.
"""
