"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory.
"""

from tillwright.session import register_pickle_by_value

register_pickle_by_value(__name__)
