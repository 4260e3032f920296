"""Column expressions shared by the operators: ids, JSON values, timestamps and text."""

from syncledger.functions.ids import norm_uuid, is_uuid, is_entity_id
from syncledger.functions.jsonfn import (
    fix_diff_kind, is_fix_diff, metadata_keys, merge_json_objects, camel_to_snake,
)
from syncledger.functions.timefn import utc_ntz, parse_rfc3339, is_rfc3339

__all__ = [
    "norm_uuid", "is_uuid", "is_entity_id", "fix_diff_kind", "is_fix_diff", "metadata_keys",
    "merge_json_objects", "camel_to_snake", "utc_ntz", "parse_rfc3339", "is_rfc3339",
]
