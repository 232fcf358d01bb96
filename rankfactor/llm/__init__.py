"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library imports this package. In addition to NumPy and PyArrow, its tasks
require ``tiktoken`` and ``xxhash`` on the executors.
"""

from rankfactor.functions.arrays import register_module_by_value

register_module_by_value(__name__)
