"""Column expressions: each is a built-in Spark expression, evaluated inside whole-stage codegen."""

from strata.functions.fields import (
    field_at, format_traffic, numeric_equals, parse_long, path_parts, split_fields, strict_long,
)
from strata.functions.text import (
    clean_line, document_words, drop_bom, format_postings, java_split, lines_of, space_words,
    whitespace_tokens,
)

__all__ = [
    "clean_line", "document_words", "drop_bom", "field_at", "format_traffic", "java_split",
    "lines_of", "numeric_equals", "parse_long", "path_parts", "space_words", "split_fields",
    "strict_long", "whitespace_tokens",
]
