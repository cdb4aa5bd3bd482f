"""Operators that prepare a corpus for training a language model.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on them.
"""

from textkin.functions import register_pickle_by_value

register_pickle_by_value(__name__)
