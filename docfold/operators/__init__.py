"""Schema-generic DataFrame operators for relational-to-document denormalisation."""

from docfold.operators.aggregate import (
    NO_HOT_KEYS,
    collect_children,
    empty_to_null,
    find_hot_keys,
    first_per_order,
    latest_by_key,
    latest_value,
    max_by_key,
    split_hot_keys,
    summarize_children,
)
from docfold.operators.ids import assign_ids, bucket_of
from docfold.operators.quality import (
    check_columns,
    diff_collections,
    diff_rows,
    find_duplicate_keys,
    find_orphans,
    reconcile_counts,
)
from docfold.operators.schedule import expand_steps
from docfold.operators.sequence import id_chunk, with_previous
from docfold.operators.shape import (
    business_key,
    find_documents,
    flags_to_boolean,
    label_by_rules,
    nest_columns,
    project_document,
)
from docfold.operators.topk import head_rows, newest_rows, top_k

__all__ = [
    "NO_HOT_KEYS",
    "assign_ids",
    "bucket_of",
    "business_key",
    "check_columns",
    "collect_children",
    "diff_collections",
    "diff_rows",
    "empty_to_null",
    "expand_steps",
    "find_documents",
    "find_duplicate_keys",
    "find_hot_keys",
    "find_orphans",
    "first_per_order",
    "flags_to_boolean",
    "head_rows",
    "id_chunk",
    "label_by_rules",
    "latest_by_key",
    "latest_value",
    "max_by_key",
    "nest_columns",
    "newest_rows",
    "project_document",
    "reconcile_counts",
    "split_hot_keys",
    "summarize_children",
    "top_k",
    "with_previous",
]
