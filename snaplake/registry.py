"""Layout of the controller register: the fixed record schema, the flat layout and its defaults.

Everything specific to the register lives here; the operators take these tables as arguments so
that they stay generic.
"""

from __future__ import annotations

import datetime as _dt

# Text written in place of a missing text value in the flat layout.
NO_DATA = "No data provided"

# Date written in place of a missing date in the flat layout (the Unix epoch).
EPOCH = _dt.date(1970, 1, 1)

# Every code point with the Unicode White_Space property, in code point order:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Kinds of controller record.
KIND_INDIVIDUAL = "individual-person"
KIND_CORPORATE = "corporate-entity"
KIND_LEGAL = "legal-person"
KIND_SUPER_SECURE = "super-secure-person"
KIND_STATEMENT = "statement"

# Snapshot part file name: psc-snapshot-<yyyy-MM-dd>_<i>of<n>.zip
PART_FILE_PREFIX = "psc-snapshot-"
PART_FILE_REGEX = r"^psc-snapshot-(\d{4}-\d{2}-\d{2})_(\d+)of(\d+)\.zip$"

# The flat layout: (output column, JSON path below the record root, kind), in output order.
# kind is one of "string", "boolean", "int", "date".
FLAT_LAYOUT: list[tuple[str, str, str]] = [
    ("company_number", "company_number", "string"),
    ("name", "data.name", "string"),
    ("kind", "data.kind", "string"),
    ("ceased", "data.ceased", "boolean"),
    ("ceased_on", "data.ceased_on", "date"),
    ("notified_on", "data.notified_on", "date"),
    ("title", "data.name_elements.title", "string"),
    ("forename", "data.name_elements.forename", "string"),
    ("surname", "data.name_elements.surname", "string"),
    ("birth_month", "data.date_of_birth.month", "int"),
    ("birth_year", "data.date_of_birth.year", "int"),
    ("country_of_residence", "data.country_of_residence", "string"),
    ("address_line_1", "data.address.address_line_1", "string"),
    ("address_line_2", "data.address.address_line_2", "string"),
    ("country", "data.address.country", "string"),
    ("locality", "data.address.locality", "string"),
    ("postal_code", "data.address.postal_code", "string"),
    ("premises", "data.address.premises", "string"),
    ("registration_number", "data.identification.registration_number", "string"),
    ("country_registered", "data.identification.country_registered", "string"),
    ("legal_authority", "data.identification.legal_authority", "string"),
    ("legal_form", "data.identification.legal_form", "string"),
    ("place_registered", "data.identification.place_registered", "string"),
    (
        "appointment_verification_statement_date",
        "data.verification_details.appointment_verification_statement_date",
        "date",
    ),
    (
        "appointment_verification_statement_due_on",
        "data.verification_details.appointment_verification_statement_due_on",
        "date",
    ),
    ("etag", "data.etag", "string"),
    ("link", "data.links.self", "string"),
]

FLAT_COLUMNS: list[str] = [c for c, _, _ in FLAT_LAYOUT]
FLAT_TEXT_COLUMNS: list[str] = [c for c, _, k in FLAT_LAYOUT if k == "string" and c != "company_number"]
FLAT_DATE_COLUMNS: list[str] = [c for c, _, k in FLAT_LAYOUT if k == "date"]

# Leaves that are validated by the typed reader but not carried into the flat layout.
VALIDATED_ONLY: list[tuple[str, str]] = [
    ("data.nationality", "string"),
    ("data.natures_of_control", "string_list"),
    ("data.verification_details.anti_money_laundering_supervisory_bodies", "string_list"),
]

# Objects of the fixed schema: a value at these paths must be a JSON object (or null).
RECORD_OBJECTS: list[str] = [
    "data",
    "data.name_elements",
    "data.date_of_birth",
    "data.address",
    "data.identification",
    "data.verification_details",
    "data.links",
]

# The long table's casts by bare column name: birth month and year to 8 bits by default (a real
# birth year does not fit and becomes null; a 16-bit map keeps it), and seven date columns parsed
# leniently.
LONG_INT_CASTS: dict[str, str] = {"month": "tinyint", "year": "tinyint"}
LONG_DATE_COLUMNS: list[str] = [
    "notified_on",
    "ceased_on",
    "identity_verified_on",
    "appointment_verification_start_on",
    "appointment_verification_end_on",
    "appointment_verification_statement_date",
    "appointment_verification_statement_due_on",
]

# Date fields of a JSON record, as paths below the record root.
RECORD_DATE_PATHS: list[str] = [
    "data.notified_on",
    "data.ceased_on",
    "data.verification_details.identity_verified_on",
    "data.verification_details.appointment_verification_start_on",
    "data.verification_details.appointment_verification_end_on",
    "data.verification_details.appointment_verification_statement_date",
    "data.verification_details.appointment_verification_statement_due_on",
]

# Documented field order of a register record's objects, keyed by the object's path. An inferred
# schema is put in this order (fields not listed follow in inferred order), so that the long
# table's columns come out as the register documents them.
RECORD_LAYOUT: dict[str, list[str]] = {
    "data": [
        "name", "kind", "etag", "ceased", "ceased_on", "notified_on", "country_of_residence", "nationality",
        "natures_of_control", "statement", "description", "is_sanctioned", "notes", "name_elements",
        "date_of_birth", "address", "identification", "verification_details", "links",
    ],
    "data.name_elements": ["forename", "surname", "title", "middle_name"],
    "data.date_of_birth": ["month", "year"],
    "data.address": [
        "address_line_1", "address_line_2", "country", "locality", "postal_code", "premises", "region",
    ],
    "data.identification": [
        "country_registered", "legal_authority", "legal_form", "place_registered", "registration_number",
    ],
    "data.verification_details": [
        "appointment_verification_statement_date", "appointment_verification_statement_due_on",
        "anti_money_laundering_supervisory_bodies", "identity_verified_on", "appointment_verification_start_on",
        "appointment_verification_end_on",
    ],
    "data.links": ["self"],
}

# Placeholder download address; callers pass the register's real address as `base_url`.
DEFAULT_BASE_URL = "https://snapshots.register.example"
DEFAULT_TOTAL_PARTS = 31
