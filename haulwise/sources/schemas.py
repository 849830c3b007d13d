"""Declared schemas of the freight back-office tables.

Every table is read with one of these schemas; a file whose columns or types differ is an
error, never silently coerced. Keys are bigint, money is decimal(19,4) and timestamps carry
no zone (timestamp_ntz).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
WEIGHT = T.DecimalType(10, 2)
SIZE = T.DecimalType(8, 2)
PCT = T.DecimalType(5, 2)
GPS = T.DecimalType(9, 6)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _struct(
    ("account_id", L), ("account_num", S), ("company_name", S), ("contact_name", S),
    ("address", S), ("city", S), ("state", S), ("zip_code", S), ("phone", S), ("fax", S),
    ("email", S), ("customer_type", S), ("credit_limit", MONEY), ("current_balance", MONEY),
    ("created_date", TS), ("is_active", B), ("notes", S), ("sales_rep_name", S),
)

DRIVERS = _struct(
    ("driver_id", L), ("first_name", S), ("last_name", S), ("license_number", S),
    ("license_expiry_date", TS), ("phone", S), ("cell_phone", S), ("email", S), ("status", S),
    ("hired_date", TS), ("terminated_date", TS), ("hourly_rate", MONEY),
    ("total_miles_driven", I), ("home_base", S), ("emergency_contact", S),
    ("emergency_phone", S), ("last_known_lat", GPS), ("last_known_lng", GPS),
    ("last_location_update", TS),
)

VEHICLES = _struct(
    ("vehicle_id", L), ("license_plate", S), ("make", S), ("model", S), ("year", I),
    ("max_weight_lbs", WEIGHT), ("vehicle_type", S), ("status", S), ("last_service_date", TS),
    ("next_service_due", TS), ("current_mileage", I), ("assigned_driver_id", L), ("notes", S),
)

FREIGHT_ORDERS = _struct(
    ("order_id", L), ("account_id", L), ("order_date", TS), ("required_date", TS),
    ("shipped_date", TS), ("status", S), ("pickup_address", S), ("pickup_city", S),
    ("pickup_state", S), ("pickup_zip", S), ("delivery_address", S), ("delivery_city", S),
    ("delivery_state", S), ("delivery_zip", S), ("total_weight", WEIGHT),
    ("special_instructions", S), ("priority", S), ("estimated_miles", I),
    ("total_cost", MONEY), ("is_billed", B), ("discount_pct", PCT), ("created_by", S),
    ("last_modified_by", S), ("last_modified_date", TS), ("insurance_value", MONEY),
    ("is_hazmat", B),
)

ORDER_LINES = _struct(
    ("line_id", L), ("order_id", L), ("description", S), ("quantity", I),
    ("weight_lbs", WEIGHT), ("length_in", SIZE), ("width_in", SIZE), ("height_in", SIZE),
    ("is_fragile", B), ("unit_cost", MONEY),
)

SHIPMENTS = _struct(
    ("shipment_id", L), ("order_id", L), ("driver_id", L), ("vehicle_id", L),
    ("assigned_date", TS), ("start_time", TS), ("end_time", TS), ("status", S),
    ("actual_pickup_time", TS), ("actual_delivery_time", TS), ("failure_reason", S),
    ("proof_of_delivery_path", S), ("driver_notes", S), ("miles_logged", I),
)

INVOICES = _struct(
    ("invoice_id", L), ("account_id", L), ("order_id", L), ("invoice_date", TS),
    ("due_date", TS), ("sub_total", MONEY), ("tax_amount", MONEY), ("discount_amount", MONEY),
    ("total_amount", MONEY), ("paid_amount", MONEY), ("status", S), ("notes", S),
    ("created_by", S), ("sent_date", TS),
)

PAYMENTS = _struct(
    ("payment_id", L), ("invoice_id", L), ("payment_date", TS), ("amount", MONEY),
    ("payment_method", S), ("reference_number", S), ("processed_by", S), ("notes", S),
)

RATE_RULES = _struct(
    ("rule_id", L), ("customer_type", S), ("weight_from", WEIGHT), ("weight_to", WEIGHT),
    ("base_rate", MONEY), ("per_mile_rate", MONEY), ("effective_date", TS),
    ("expiry_date", TS), ("is_active", B),
)

ORDER_FORM = _struct(
    ("account_id", L), ("pickup_address", S), ("pickup_city", S), ("pickup_state", S),
    ("pickup_zip", S), ("delivery_address", S), ("delivery_city", S), ("delivery_state", S),
    ("delivery_zip", S), ("weight", S), ("miles", S), ("required_date", S), ("priority", S),
    ("is_hazmat", B), ("instructions", S), ("item_description", S), ("item_quantity", S),
)

ORDER_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("action", S), ("order_id", L),
    ("new_status", S), ("driver_id", L), ("vehicle_id", L), ("discount_pct", PCT),
    ("notes", S), ("requested_by", S), ("form", ORDER_FORM),
)

SHIPMENT_EVENTS = _struct(
    ("event_id", L), ("shipment_id", L), ("event_time", TS), ("received_at", TS),
    ("kind", S), ("new_status", S), ("notes", S), ("gps_lat", GPS), ("gps_lng", GPS),
    ("miles_logged", I), ("pod_path", S), ("reported_by", S),
)

GPS_PINGS = _struct(
    ("ping_id", L), ("driver_id", L), ("ping_time", TS), ("received_at", TS),
    ("latitude", GPS), ("longitude", GPS), ("speed", I), ("heading", I),
)

ACCOUNT_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("action", S), ("account_id", L), ("company_name", S),
    ("contact_name", S), ("address", S), ("city", S), ("state", S), ("zip_code", S), ("phone", S),
    ("email", S), ("customer_type", S), ("credit_limit", MONEY), ("sales_rep_name", S),
    ("is_active", B), ("notes", S), ("requested_by", S),
)

DRIVER_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("action", S), ("driver_id", L), ("vehicle_id", L),
    ("first_name", S), ("last_name", S), ("license_number", S), ("license_expiry_date", TS),
    ("phone", S), ("cell_phone", S), ("email", S), ("hourly_rate", MONEY), ("home_base", S),
    ("emergency_contact", S), ("emergency_phone", S), ("requested_by", S),
)

SETTINGS = _struct(
    ("setting_id", L), ("setting_key", S), ("setting_value", S), ("description", S),
    ("last_modified", TS),
)

AUDIT_LOG = _struct(
    ("table_name", S), ("record_id", L), ("action", S), ("old_values", S),
    ("new_values", S), ("changed_by", S), ("changed_at", TS),
)

# Table name -> declared schema, in load order.
SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "drivers": DRIVERS,
    "vehicles": VEHICLES,
    "freight_orders": FREIGHT_ORDERS,
    "order_lines": ORDER_LINES,
    "shipments": SHIPMENTS,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "rate_rules": RATE_RULES,
    "order_requests": ORDER_REQUESTS,
    "shipment_events": SHIPMENT_EVENTS,
    "gps_pings": GPS_PINGS,
}

# Tables that jobs read as they are stored, besides those that are loaded into snapshots.
DIRECT_SCHEMAS: dict[str, T.StructType] = {
    "account_requests": ACCOUNT_REQUESTS,
    "driver_requests": DRIVER_REQUESTS,
    "settings": SETTINGS,
}

# Tables that describe the current state (as opposed to request and event feeds).
STATE_TABLES = (
    "accounts", "drivers", "vehicles", "freight_orders", "order_lines", "shipments",
    "invoices", "payments",
)
