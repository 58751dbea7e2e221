"""Column-level functions: pure ``Column -> Column`` expressions.

They are built from Spark's native expressions only, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from hirescope.functions.classify import (
    classify,
    classify_domain,
    classify_seniority,
    classify_whole_words,
    matching_domains,
)
from hirescope.functions.text import (
    clean_company,
    clean_title,
    extract_city,
    flag_remote,
    is_usable_title,
    normalize_nulls,
    parse_iso_timestamp,
    utc_wall_time,
)
from hirescope.functions.dates import date_parts, month_index, month_from_index, exact_share

__all__ = [
    "classify", "classify_domain", "classify_seniority", "classify_whole_words",
    "matching_domains", "clean_company", "clean_title", "extract_city", "flag_remote",
    "is_usable_title", "normalize_nulls", "parse_iso_timestamp", "utc_wall_time",
    "date_parts", "month_index", "month_from_index", "exact_share",
]
