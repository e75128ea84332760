"""Column expressions and small per-value helpers shared by the operators."""

from audiencekit.functions.exprs import (
    BASE_FIELDS,
    email_key,
    gmt_text,
    is_empty,
    post_id_value,
    strip_prefix,
    type_label,
    ucwords,
)
from audiencekit.functions.phpserial import php_array_keys, php_array_values, registry_fields

__all__ = [
    "BASE_FIELDS",
    "email_key",
    "gmt_text",
    "is_empty",
    "php_array_keys",
    "php_array_values",
    "post_id_value",
    "registry_fields",
    "strip_prefix",
    "type_label",
    "ucwords",
]
