"""Column-level helpers."""

from fraglens.functions.columns import (
    bad_integer_cell,
    clean_cell,
    clean_names,
    columns_matching,
    file_name,
    id_text,
    in_set,
    lacks_text,
    lenient_double,
    lenient_int,
    lenient_long,
    parent_dir,
    snake_case,
    snake_case_columns,
)

__all__ = [
    "bad_integer_cell", "clean_cell", "clean_names", "columns_matching", "file_name",
    "id_text", "in_set", "lacks_text", "lenient_double", "lenient_int", "lenient_long",
    "parent_dir", "snake_case", "snake_case_columns",
]
