"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this subpackage.
"""

from clickyard.session import register_module_by_value

register_module_by_value(__name__)
