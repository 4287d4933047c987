"""Filtering, deduplication, mixing and packing of text corpora for language model training.

`jobs` runs each operator on the tables in a data directory. Nothing else in splitline depends on this package.
"""

from splitline.tasks import register_module_by_value

register_module_by_value(__name__)
