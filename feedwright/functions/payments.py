"""Fields of card-processor webhook events.

The payload is ``data.object`` with the payment intent id, amount in cents, currency,
status and ``metadata`` ids. Any level of it may be NULL; a NULL level makes the field NULL.
The payload may also arrive as JSON text; ``payload_struct`` types it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.money import cents_to_dollars

PAYLOAD_SCHEMA = (
    "object struct<id string, amount bigint, currency string, status string, "
    "metadata struct<order_id string, location_id string, customer_id string>>"
)

SUCCEEDED = "payment_intent.succeeded"
REFUNDED = "charge.refunded"
CREATED = "payment_intent.created"
FAILED = "payment_intent.payment_failed"
CHARGED = "charge.succeeded"


def payload_struct(c) -> Column:
    """The payload as a struct, whether it is already nested or JSON text."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, PAYLOAD_SCHEMA)


def intent_id() -> Column:
    return F.col("data.object.id")


def amount_cents() -> Column:
    return F.col("data.object.amount").cast("bigint")


def amount_dollars() -> Column:
    return cents_to_dollars(amount_cents())


def metadata(field: str) -> Column:
    """One of order_id, location_id, customer_id."""
    return F.col(f"data.object.metadata.{field}")


def with_struct_payload(events: DataFrame) -> DataFrame:
    """Events whose ``data`` column is JSON text get it parsed into the nested struct."""
    if dict(events.dtypes).get("data") == "string":
        return events.withColumn("data", F.from_json("data", PAYLOAD_SCHEMA))
    return events
