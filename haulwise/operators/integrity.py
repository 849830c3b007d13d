"""Loading, normalising and checking the tables; typed settings.

``normalise`` maps code columns to one spelling, ``load_tables`` turns raw tables into typed
snapshots without exact repeats, and ``check_constraints`` reports the key, reference,
not-null and length rules the data model declares, as rows instead of errors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.functions import codes
from haulwise.sources.schemas import SCHEMAS
from haulwise.sources.tables import Tables, read_table

# Code columns per table and the domain each is matched against.
CANONICAL_COLUMNS = {
    "drivers": {"status": codes.DRIVER_STATUSES},
    "vehicles": {"status": codes.VEHICLE_STATUSES},
    "freight_orders": {"status": codes.ORDER_STATUSES},
    "shipments": {"status": codes.SHIPMENT_STATUSES},
    "invoices": {"status": codes.INVOICE_STATUSES},
    "payments": {"payment_method": codes.PAYMENT_METHODS},
    "order_requests": {"new_status": codes.ORDER_STATUSES},
    "shipment_events": {"new_status": codes.SHIPMENT_STATUSES},
}
# Columns that are trimmed and upper-cased.
UPPER_COLUMNS = ("customer_type", "priority", "state", "pickup_state", "delivery_state")

# Columns every row must fill, per table.
REQUIRED = {
    "accounts": ("account_id", "company_name", "created_date", "credit_limit", "current_balance",
                 "customer_type", "is_active"),
    "drivers": ("driver_id", "first_name", "last_name", "status", "total_miles_driven"),
    "vehicles": ("current_mileage", "license_plate", "status", "vehicle_id"),
    "freight_orders": ("account_id", "discount_pct", "is_billed", "is_hazmat", "order_date", "order_id",
                       "priority", "status"),
    "order_lines": ("description", "is_fragile", "line_id", "order_id", "quantity"),
    "shipments": ("assigned_date", "driver_id", "order_id", "shipment_id", "status", "vehicle_id"),
    "invoices": ("account_id", "discount_amount", "invoice_date", "invoice_id", "order_id", "paid_amount",
                 "status", "sub_total", "tax_amount", "total_amount"),
    "payments": ("amount", "invoice_id", "payment_date", "payment_id"),
}

# References: (table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("freight_orders", "account_id", "accounts", "account_id"),
    ("invoices", "account_id", "accounts", "account_id"),
    ("order_lines", "order_id", "freight_orders", "order_id"),
    ("shipments", "order_id", "freight_orders", "order_id"),
    ("invoices", "order_id", "freight_orders", "order_id"),
    ("shipments", "driver_id", "drivers", "driver_id"),
    ("shipments", "vehicle_id", "vehicles", "vehicle_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
    ("vehicles", "assigned_driver_id", "drivers", "driver_id"),
)

# Declared text lengths, in characters, by column name (any table) ...
MAX_LENGTH = {
    "company_name": 100, "contact_name": 100, "email": 100, "sales_rep_name": 100,
    "address": 200, "pickup_address": 200, "delivery_address": 200,
    "city": 50, "pickup_city": 50, "delivery_city": 50,
    "state": 2, "pickup_state": 2, "delivery_state": 2,
    "zip_code": 10, "pickup_zip": 10, "delivery_zip": 10,
    "phone": 20, "fax": 20,
    "special_instructions": 500, "failure_reason": 500, "proof_of_delivery_path": 500,
    "driver_notes": 500, "reference_number": 100,
}
# ... and by (table, column) where the name alone is ambiguous.
MAX_LENGTH_BY_TABLE = {("invoices", "notes"): 500, ("payments", "notes"): 200}

CHECKED_TABLES = ("accounts", "drivers", "vehicles", "freight_orders", "order_lines", "shipments",
                  "invoices", "payments")


def normalise(name: str, df: DataFrame) -> DataFrame:
    """Trim/upper-case type, priority and state codes; canonical status and method spelling."""
    cols = {}
    for c in UPPER_COLUMNS:
        if c in df.columns:
            cols[c] = codes.upper_trim(F.col(c))
    for c, values in CANONICAL_COLUMNS.get(name, {}).items():
        cols[c] = codes.canonical(F.col(c), values, spaced=True)
    return df.withColumns(cols) if cols else df


# Time column each fact snapshot is clustered on within its files, so that date filters in
# the reports skip Parquet row groups by their min/max statistics.
CLUSTER_BY = {
    "freight_orders": "order_date", "shipments": "assigned_date", "invoices": "invoice_date",
    "payments": "payment_date", "order_requests": "requested_at", "shipment_events": "event_time",
    "gps_pings": "ping_time",
}


def load_counts(raw: DataFrame, clean: DataFrame, name: str) -> DataFrame:
    read = raw.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
    written = clean.agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table_name", F.lit(name))
    return (read.join(written, "table_name")
            .select("table_name", "rows_read", "rows_written",
                    (F.col("rows_read") - F.col("rows_written")).alias("repeats_dropped")))


def load_tables(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None,
                names: tuple[str, ...] | None = None) -> DataFrame:
    """Read each table with its declared schema, normalise codes, drop exact repeats.

    When ``snapshot_dir`` is given, each clean table is written there (one Parquet dataset per
    table, commit marker last) and the written counts are read back from the snapshot.
    Returns one row per table: table_name, rows_read, rows_written, repeats_dropped.
    """
    from haulwise.sources.tables import write_snapshot

    names = names or tuple(SCHEMAS)
    raws = {n: read_table(spark, data_dir, n) for n in names}
    clean = {n: normalise(n, df).distinct() for n, df in raws.items()}
    if snapshot_dir is not None:
        ordered = {n: df.sortWithinPartitions(CLUSTER_BY[n]) if n in CLUSTER_BY else df
                   for n, df in clean.items()}
        write_snapshot(ordered, snapshot_dir, names)
        clean = {n: read_table(spark, snapshot_dir, n) for n in names}
    return reduce(DataFrame.unionByName, [load_counts(raws[n], clean[n], n) for n in names])


def _row_rules(name: str, df: DataFrame) -> DataFrame:
    """not_null and too_long violations of one table in a single scan: each row yields an
    array of the (rule, column) pairs it breaks, which is exploded."""
    checks = []
    for c in REQUIRED.get(name, ()):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))))
    for c in df.columns:
        limit = MAX_LENGTH_BY_TABLE.get((name, c), MAX_LENGTH.get(c))
        if limit is not None:
            checks.append(F.when(F.length(F.col(c)) > limit,
                                 F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name"))))
    key = F.col(df.columns[0]).cast("string").alias("key_value")
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(key, F.explode(broken).alias("_v"))
            .select(F.lit(name).alias("table_name"), "_v.rule", "_v.column_name", "key_value"))


def check_constraints(tables: Tables) -> DataFrame:
    """Violations of key, reference, not-null and length rules, one row per (table, rule,
    column, key). Each table is scanned once for the row rules, once for its key and once per
    reference it holds."""
    out = []
    for name in CHECKED_TABLES:
        df = tables[name]
        pk = df.columns[0]
        out.append(df.groupBy(pk).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
                   .select(F.lit(name).alias("table_name"), F.lit("pk_repeat").alias("rule"),
                           F.lit(pk).alias("column_name"), F.col(pk).cast("string").alias("key_value")))
        out.append(_row_rules(name, df))
    for child, col, parent, pkey in FOREIGN_KEYS:
        c = tables[child]
        p = tables[parent].select(F.col(pkey).alias(col))
        key = F.col(c.columns[0]).cast("string").alias("key_value")
        out.append(c.filter(F.col(col).isNotNull()).join(p, col, "left_anti").select(
            F.lit(child).alias("table_name"), F.lit("fk_missing").alias("rule"), F.lit(col).alias("column_name"), key))
    return reduce(DataFrame.unionByName, out).distinct()


# Settings with their types and defaults.
SETTINGS = {
    "DefaultPaymentTerms": ("int", "30"),
    "ArchiveDaysOld": ("int", "365"),
    "MaxDriverHoursDay": ("int", "10"),
    "BatchLockTimeout": ("int", None),
    "FuelSurcharge": ("decimal(19,4)", "0.15"),
    "TaxRate": ("decimal(19,4)", "0"),
    "MaxCreditCheckAmount": ("decimal(19,4)", None),
    "EODReportEmail": ("string", None),
    "SmtpServer": ("string", None),
    "PODBasePath": ("string", None),
}


def settings_lookup(settings: DataFrame) -> DataFrame:
    """One row per known setting: its stored text, the value as its type reads it (NULL when it
    cannot), the default, the value in effect and where that came from.

    Keys compare trimmed and case-insensitively; of repeated ones the highest setting_id counts.
    """
    known = settings.sparkSession.createDataFrame([(k.lower(), k, t, d) for k, (t, d) in SETTINGS.items()],
                                                  "key string, setting_key string, value_type string, default_value string")
    stored = settings.groupBy(F.lower(F.trim("setting_key")).alias("key")).agg(F.max(F.struct("setting_id", F.trim("setting_value").alias("value"))).alias("last"))
    value = F.col("last.value")
    typed = (F.when(F.col("value_type") == "int", value.try_cast("int").cast("string"))
             .when(F.col("value_type") == "string", F.when(value != "", value)).otherwise(value.try_cast("decimal(19,4)").cast("string")))
    return known.join(stored, "key", "left").select(
        "setting_key", "value_type", value.alias("setting_value"), typed.alias("parsed_value"), "default_value",
        F.coalesce(typed, "default_value").alias("effective_value"), F.when(typed.isNotNull(), "setting").otherwise("default").alias("source"))


def whole_setting(settings: DataFrame, key: str, least: int = 0) -> int:
    """A setting that is a whole number from ``least`` up, or else its default."""
    row = settings_lookup(settings).where(F.col("setting_key") == key).first()
    own = int(row["parsed_value"]) if row["parsed_value"] is not None else least - 1
    return own if own >= least else int(row["default_value"])


def _constraints_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        pk = SCHEMAS[name].fields[0].name
        key = f"CAST({pk} AS VARCHAR)"
        parts.append(f"SELECT '{name}', 'pk_repeat', '{pk}', {key} FROM {name} GROUP BY {pk} HAVING count(*) > 1")
        for c in REQUIRED.get(name, ()):
            parts.append(f"SELECT '{name}', 'not_null', '{c}', {key} FROM {name} WHERE {c} IS NULL")
        for f in SCHEMAS[name].fields:
            limit = MAX_LENGTH_BY_TABLE.get((name, f.name), MAX_LENGTH.get(f.name))
            if limit is not None:
                parts.append(f"SELECT '{name}', 'too_long', '{f.name}', {key} FROM {name} "
                             f"WHERE length({f.name}) > {limit}")
    for child, col, parent, pkey in FOREIGN_KEYS:
        key = f"CAST(c.{SCHEMAS[child].fields[0].name} AS VARCHAR)"
        parts.append(f"SELECT '{child}', 'fk_missing', '{col}', {key} FROM {child} c WHERE c.{col} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{col})")
    return ("SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) +
            "\n) v(table_name, rule, column_name, key_value)")


# Reference formulation for tests (DuckDB dialect), one SELECT per rule.
CHECK_CONSTRAINTS_SQL = _constraints_sql()


def _load_counts_sql() -> str:
    parts = []
    for name, schema in SCHEMAS.items():
        cols = []
        for f in schema.fields:
            if f.name in UPPER_COLUMNS:
                cols.append(f"upper(trim({f.name}))")
            elif f.name in CANONICAL_COLUMNS.get(name, {}):
                values = CANONICAL_COLUMNS[name][f.name]
                cases = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
                cols.append(f"coalesce(CASE lower(regexp_replace({f.name}, '\\s+', '', 'g')) {cases} END, {f.name})")
            else:
                cols.append(f.name)
        parts.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
                     f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {name})) AS rows_written")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, rows_read, rows_written, rows_read - rows_written AS repeats_dropped FROM (\n{body}\n)"


# Reference formulation of the load counts for tests: rows read, and distinct rows after the
# same normalisation of code columns (DuckDB dialect).
LOAD_TABLES_SQL = _load_counts_sql()
