"""Code values (statuses, types, methods) and their normalisation.

The stored tables mix spellings ('intransit', 'credit card', ' tx', 'r'). Codes are matched
ignoring case and white space and mapped to one canonical spelling; an unmatched value is left
as stored, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of each code domain, as the tables store them.
ORDER_STATUSES = ("Pending", "Assigned", "PickedUp", "InTransit", "Delivered", "Cancelled",
                  "Failed", "OnHold")
SHIPMENT_STATUSES = ("Assigned", "PickedUp", "InTransit", "Delivered", "Failed", "Cancelled")
ACTIVE_SHIPMENT_STATUSES = ("Assigned", "PickedUp", "InTransit")
DRIVER_STATUSES = ("Available", "OnRoute", "OffDuty", "Terminated", "LOA")
VEHICLE_STATUSES = ("Available", "InUse", "Maintenance", "Retired")
INVOICE_STATUSES = ("Draft", "Sent", "Paid", "PartialPaid", "Overdue", "Void")
PAYMENT_METHODS = ("Check", "ACH", "CreditCard", "Cash", "Wire")
REQUEST_ACTIONS = ("Create", "SetStatus", "Cancel", "Assign", "Discount")
EVENT_KINDS = ("Status", "Complete", "Fail")

# Order status moves the order desk may make: from -> allowed targets.
ORDER_TRANSITIONS = {
    "Pending": ("Assigned", "Cancelled", "OnHold"),
    "Assigned": ("PickedUp", "Cancelled", "OnHold"),
    "PickedUp": ("InTransit", "Failed"),
    "InTransit": ("Delivered", "Failed"),
    "Failed": ("Pending", "Cancelled"),
    "OnHold": ("Pending", "Cancelled"),
}

# Shipment statuses that a shipment passes on to its order.
CASCADED_STATUSES = ("PickedUp", "InTransit", "Delivered", "Failed", "Cancelled")


def squash(col: Column) -> Column:
    """Lower-case with all white space removed: the key codes are compared on."""
    return F.lower(F.regexp_replace(col, r"\s+", ""))


def canonical_or_null(col: Column, values: tuple[str, ...], spaced: bool = False) -> Column:
    """Canonical spelling of a code, or NULL when it matches none of ``values``.

    Case and white space around a code do not count; with ``spaced``, neither does white space
    inside it ("In Transit").
    """
    key = squash(col) if spaced else F.lower(F.trim(col))
    expr = F.lit(None).cast("string")
    for v in reversed(values):
        expr = F.when(key == v.lower(), F.lit(v)).otherwise(expr)
    return expr


def canonical(col: Column, values: tuple[str, ...], spaced: bool = False) -> Column:
    """Canonical spelling of a code, or the value as stored when it matches none."""
    return F.coalesce(canonical_or_null(col, values, spaced), col)


def upper_trim(col: Column) -> Column:
    return F.upper(F.trim(col))


def is_open_invoice(status: Column) -> Column:
    """Open invoices are those not Paid and not Void (compared trimmed, case-insensitively)."""
    return ~F.lower(F.trim(status)).isin("paid", "void")


def is_void(status: Column) -> Column:
    return F.lower(F.trim(status)) == "void"
