"""Typing and money rules for retail invoice lines.

Invoice times are local ``M/d/yyyy H:mm`` text, possibly padded with spaces;
anything else becomes NULL rather than failing the job. Money is exact decimal:
prices keep four places, a NaN price counts as missing, and rounding is half
away from zero. Results leave as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Invoice time format written by the shop's export.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"
# Invoice numbers that start with this (case-sensitive) are cancellations.
CANCEL_PREFIX = "C"

PRICE_TYPE = DecimalType(20, 4)
QUANTITY_TYPE = DecimalType(10, 0)


def invoice_time(col: str | Column = "InvoiceDate", fmt: str = INVOICE_TIME_FORMAT) -> Column:
    """Parse trimmed invoice-time text; NULL when it does not match ``fmt``. A timestamp column stays as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.typeof(c) == "timestamp", c.try_cast("timestamp")).otherwise(F.try_to_timestamp(F.trim(c.cast("string")), F.lit(fmt)))


def whole_int(col: str | Column) -> Column:
    """Integer part of a number given as double or text; NULL when missing or out of range."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double").try_cast("int")


def price(col: str | Column = "UnitPrice") -> Column:
    """Unit price as decimal(20,4); NaN and unparsable values become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.try_cast("double")
    return F.when(F.isnan(d), F.lit(None)).otherwise(d.try_cast(PRICE_TYPE))


def line_amount(quantity: str | Column = "Quantity", unit_price: str | Column = "UnitPrice") -> Column:
    """Exact quantity × price, NULL if either is missing."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast(QUANTITY_TYPE) * price(unit_price)


def cents(amount: Column) -> Column:
    """Round an exact amount half away from zero to 2 places (stays decimal)."""
    return F.round(amount, 2)


def to_money(amount: Column) -> Column:
    """Round to cents and return as double, the published money type."""
    return F.round(amount, 2).cast("double")


def is_valid_sale(customer: str = "CustomerID", invoice: str = "InvoiceNo",
                  cancel_prefix: str = CANCEL_PREFIX) -> Column:
    """True for lines with a customer whose invoice is not a cancellation; never NULL."""
    return F.coalesce(
        F.col(customer).isNotNull() & ~F.col(invoice).startswith(cancel_prefix), F.lit(False)
    )


def is_cancellation(customer: str = "CustomerID", invoice: str = "InvoiceNo",
                    cancel_prefix: str = CANCEL_PREFIX) -> Column:
    """True for lines with a customer whose invoice is a cancellation."""
    return F.coalesce(
        F.col(customer).isNotNull() & F.col(invoice).startswith(cancel_prefix), F.lit(False)
    )


# Size labels of an invoice amount: below 50 is Small, 50 to 200 inclusive is Medium.
SMALL_BELOW = 50
MEDIUM_UP_TO = 200


def order_size(amount: Column, small_below: float = SMALL_BELOW,
               medium_up_to: float = MEDIUM_UP_TO) -> Column:
    """Label an invoice amount Small, Medium, Large, or Unknown when NULL."""
    return (
        F.when(amount.isNull(), F.lit("Unknown"))
        .when(amount < F.lit(small_below), F.lit("Small"))
        .when(amount <= F.lit(medium_up_to), F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )
