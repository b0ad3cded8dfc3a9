"""Column expressions. All of them are built-in Spark expressions, so they run inside whole-stage codegen."""

from snaplake.functions.casts import lenient_int
from snaplake.functions.dates import is_ymd_text, lenient_date
from snaplake.functions.text import is_blank, normalize_company_number, normalize_name, unicode_trim

__all__ = [
    "is_blank",
    "is_ymd_text",
    "lenient_date",
    "lenient_int",
    "normalize_company_number",
    "normalize_name",
    "unicode_trim",
]
