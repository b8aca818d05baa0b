"""Readers of the raw inputs and the layout of the stored tables."""

from turnstile.sources.files import (lines_to_fields, read_swipe_lines, read_swipe_rows,
                                     read_visit_questions, table_path)
from turnstile.sources.warehouse import Warehouse

__all__ = ["lines_to_fields", "read_swipe_lines", "read_swipe_rows", "read_visit_questions",
           "table_path", "Warehouse"]
