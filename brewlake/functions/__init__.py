"""Column helpers: each returns a native Spark ``Column`` expression."""

from brewlake.functions.text import is_blank, partition_slug, strip_unicode, trim_spaces, normalize
from brewlake.functions.runs import is_well_formed_run_id, run_id_at

__all__ = [
    "is_blank", "partition_slug", "strip_unicode", "trim_spaces", "normalize",
    "is_well_formed_run_id", "run_id_at",
]
