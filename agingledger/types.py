"""Spark types shared by every layer."""

from pyspark.sql import types as T

# Money is exact: precision 38, scale 9, as the landing schema declares it.
MONEY = T.DecimalType(38, 9)

# Operands are narrowed to decimal(37,9) before adding or subtracting, so the
# result is an exact decimal(38,9) instead of Spark's rounded decimal(38,8).
MONEY_OPERAND = T.DecimalType(37, 9)

PAYMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("paidOnDate", T.StringType()),
        T.StructField("totalAmount", MONEY),
    ]
)

ALLOCATION = T.StructType([T.StructField("payment", PAYMENT)])

ALLOCATIONS = T.ArrayType(ALLOCATION)

CUSTOMER_REF = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("companyName", T.StringType()),
    ]
)
