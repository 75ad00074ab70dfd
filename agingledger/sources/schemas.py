"""Registry of the versioned landing schemas.

A delivered record is typed by the schema its sender names.  JSON inference
is never used: every read states its schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

from agingledger.types import ALLOCATIONS, CUSTOMER_REF, MONEY

_TEXT = T.StringType()

# Scalar fields shared by both versions, in landing order (before the customer).
_HEAD = [T.StructField("id", _TEXT), T.StructField("invoiceNumber", _TEXT)]

# Fields after the customer, in landing order.
_TAIL = [
    T.StructField("issueDate", _TEXT),
    T.StructField("dueDate", _TEXT),
    T.StructField("modifiedDate", _TEXT),
    T.StructField("sourceModifiedDate", _TEXT),
    T.StructField("paidOnDate", _TEXT),
    T.StructField("totalAmount", MONEY),
    T.StructField("amountDue", MONEY),
    T.StructField("status", _TEXT),
    T.StructField("paymentAllocations", ALLOCATIONS),
]

V1_RECORD = T.StructType(_HEAD + [T.StructField("customerRef", CUSTOMER_REF)] + _TAIL)

V2_RECORD = T.StructType(
    _HEAD
    + [T.StructField("customerId", _TEXT), T.StructField("customerName", _TEXT)]
    + _TAIL
)

RECORDS = {"v1": V1_RECORD, "v2": V2_RECORD}

LOAD_SUFFIX = T.StructField("load_suffix", _TEXT)

LANDING = {name: T.StructType(schema.fields + [LOAD_SUFFIX]) for name, schema in RECORDS.items()}

# Landing folder of each schema version, below a landing root.
LANDING_FOLDERS = {"v1": "invoices_v1", "v2": "invoices_v2"}

# Allowed keys of the nested objects, the same in both versions.
CUSTOMER_KEYS = ("id", "companyName")
ALLOCATION_KEYS = ("payment",)
PAYMENT_KEYS = ("id", "paidOnDate", "totalAmount")

# Record fields holding money; all other scalar fields are text.
AMOUNT_FIELDS = ("totalAmount", "amountDue")


def record_schema(schema_name: str) -> T.StructType:
    """Record schema of a version; an unknown version is an error."""
    try:
        return RECORDS[schema_name]
    except KeyError:
        raise ValueError(f"unknown schema version {schema_name!r}") from None


def landing_schema(schema_name: str) -> T.StructType:
    record_schema(schema_name)
    return LANDING[schema_name]


def record_keys(schema_name: str) -> tuple[str, ...]:
    return tuple(record_schema(schema_name).fieldNames())


def text_fields(schema_name: str) -> tuple[str, ...]:
    return tuple(
        f.name for f in record_schema(schema_name).fields if isinstance(f.dataType, T.StringType)
    )
