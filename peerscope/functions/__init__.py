"""Column-expression helpers. All are built-in Spark expressions (JVM-side, codegen'd)."""

from peerscope.functions.columns import (
    evidence_text,
    first_by_order,
    nan_to_null,
    null_safe_join_condition,
    norm_identity_text,
    parse_decimal_text,
    per90,
    sha1_hex,
    trim_unicode,
)

__all__ = ["evidence_text", "first_by_order", "nan_to_null", "null_safe_join_condition",
           "norm_identity_text", "parse_decimal_text", "per90", "sha1_hex", "trim_unicode"]
