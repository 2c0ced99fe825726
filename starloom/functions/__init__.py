"""Column-level functions: suffix typing and name formatting."""

from starloom.functions.names import full_name
from starloom.functions.suffix_types import (
    SUFFIX_TYPES,
    MissingTypeSuffix,
    SuffixType,
    UnknownTypeSuffix,
    misfit_condition,
    suffix_type,
    typed_column,
    value_text,
)

__all__ = [
    "SUFFIX_TYPES",
    "MissingTypeSuffix",
    "SuffixType",
    "UnknownTypeSuffix",
    "full_name",
    "misfit_condition",
    "suffix_type",
    "typed_column",
    "value_text",
]
