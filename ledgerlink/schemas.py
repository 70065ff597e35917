"""Declared schemas of the landed extracts and names shared by the jobs."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_MONEY = DecimalType(18, 3)
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def _nullable(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SETTLEMENT_EVENTS = _nullable(
    ("event_id", StringType()),
    ("settlement_id", StringType()),
    ("merchant_id", StringType()),
    ("event_type", StringType()),
    ("event_ts", TimestampNTZType()),
    ("gross_amount", RAW_MONEY),
    ("fee_amount", RAW_MONEY),
    ("net_amount", RAW_MONEY),
    ("currency", StringType()),
    ("status", StringType()),
    ("source_updated_at", TimestampNTZType()),
)

JOURNAL_ENTRIES = _nullable(
    ("je_id", StringType()),
    ("posting_date", DateType()),
    ("account", IntegerType()),
    ("entity", StringType()),
    ("debit", RAW_MONEY),
    ("credit", RAW_MONEY),
    ("currency", StringType()),
    ("memo", StringType()),
    ("created_at", TimestampNTZType()),
)

MERCHANTS = _nullable(
    ("merchant_id", StringType()),
    ("merchant_name", StringType()),
    ("legal_entity", StringType()),
    ("country", StringType()),
    ("onboarded_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

MATERIALITY_THRESHOLDS = _nullable(
    ("legal_entity", StringType()),
    ("currency", StringType()),
    ("threshold", MONEY),
    ("updated_at", TimestampNTZType()),
)

PERIOD_APPROVALS = _nullable(
    ("posting_date", DateType()),
    ("legal_entity", StringType()),
    ("approved_by", StringType()),
    ("approved_at", TimestampNTZType()),
)

VARIANCE_RESOLUTIONS = _nullable(
    ("resolution_id", StringType()),
    ("posting_date", DateType()),
    ("legal_entity", StringType()),
    ("currency", StringType()),
    ("resolution_code", StringType()),
    ("resolved_by", StringType()),
    ("resolved_at", TimestampNTZType()),
    ("note", StringType()),
)

# Landed extracts by table name; each lands as ``<name>.parquet`` in a folder.
EXTRACTS = {
    "settlement_events": SETTLEMENT_EVENTS,
    "journal_entries": JOURNAL_ENTRIES,
    "merchants": MERCHANTS,
}
LOOKUP_TABLES = {
    "materiality_thresholds": MATERIALITY_THRESHOLDS,
    "period_approvals": PERIOD_APPROVALS,
    "variance_resolutions": VARIANCE_RESOLUTIONS,
}

# The reconciliation grain: one tie-out cell per posting date, entity, currency.
GRAIN = ("posting_date", "legal_entity", "currency")

# Change-time column of each extract, which orders its versions.
CHANGE_TIME = {
    "settlement_events": "source_updated_at",
    "journal_entries": "created_at",
    "merchants": "updated_at",
}

# Lineage labels stamped on staged rows.
SOURCE_RELATION = {
    "settlement_events": "payments_db.settlement_events",
    "journal_entries": "netsuite.journal_entries",
    "merchants": "crm.merchants",
}
SOURCE_TIMEZONE = "UTC"


_JSON_TYPE_NAMES = {"bigint": "long", "int": "integer"}


def _schema(spec: str) -> StructType:
    """A nullable schema from ``"name:type name:type ..."`` (SQL type names)."""
    return StructType.fromJson(
        {
            "type": "struct",
            "fields": [
                {"name": n, "type": _JSON_TYPE_NAMES.get(t, t), "nullable": True, "metadata": {}}
                for n, t in (item.split(":") for item in spec.split())
            ],
        }
    )


# Stored settlement fact, partitioned by accounting_date.
FACT = _schema(
    "event_id:string settlement_id:string merchant_id:string legal_entity:string "
    "event_type:string event_ts:timestamp_ntz accounting_date:date "
    "gross_amount:decimal(18,2) fee_amount:decimal(18,2) net_amount:decimal(18,2) "
    "signed_net_amount:decimal(18,2) currency:string status:string "
    "source_updated_at:timestamp_ntz source_record_fingerprint:string "
    "source_relation:string settlement_event_key:string record_hash:string"
)

# Latest version of each journal line of every account, partitioned by posting_date.
JOURNAL_LINES = _schema(
    "je_id:string posting_date:date account:int legal_entity:string "
    "debit_amount:decimal(18,2) credit_amount:decimal(18,2) currency:string memo:string "
    "created_at_utc:timestamp_ntz created_at:timestamp_ntz source_timezone:string "
    "source_relation:string source_record_fingerprint:string"
)

# Stored tie-out, partitioned by posting_date and sorted by the rest of the grain.
TIEOUT = _schema(
    "tieout_key:string posting_date:date legal_entity:string currency:string "
    "settlement_net:decimal(38,2) gl_net:decimal(38,2) variance:decimal(38,2) "
    "absolute_variance:decimal(38,2) variance_direction:string variance_pct_of_gl:double "
    "variance_status:string reconciliation_status:string has_settlement_activity:boolean "
    "has_gl_activity:boolean settlement_event_count:bigint gl_entry_count:bigint "
    "settlement_min_event_ts:timestamp_ntz settlement_max_event_ts:timestamp_ntz "
    "gl_min_created_at:timestamp_ntz gl_max_created_at:timestamp_ntz "
    "latest_settlement_source_updated_at:timestamp_ntz latest_gl_created_at:timestamp_ntz "
    "needs_investigation:boolean investigation_priority:string "
    "deterministic_root_cause_hint:string evidence_hash:string "
    "latest_source_activity_at:timestamp_ntz tieout_fingerprint:string "
    "certification_status:string"
)

# Certified cells with their evidence on the day they were first certified; rows are only ever added.
ARCHIVE = _schema(
    "posting_date:date legal_entity:string currency:string settlement_net:decimal(38,2) "
    "gl_net:decimal(38,2) variance:decimal(38,2) variance_status:string "
    "reconciliation_status:string needs_investigation:boolean investigation_priority:string "
    "deterministic_root_cause_hint:string evidence_hash:string certification_status:string "
    "certified_on:date"
)

# Append-only log of successful tie-out runs.
RUN_LOG = _schema(
    "run_log_id:string run_id:string run_started_at_utc:timestamp_ntz "
    "run_completed_at_utc:timestamp_ntz target_name:string target_schema:string "
    "model_name:string model_relation:string row_count:bigint matched_count:bigint "
    "exception_count:bigint amount_variance_count:bigint gl_only_count:bigint "
    "settlement_only_count:bigint output_fingerprint:string run_status:string "
    "created_at_utc:timestamp_ntz"
)

# One result row per data control.
CONTROL_RESULTS = _schema(
    "table_name:string check_name:string column_name:string severity:string "
    "failures:bigint status:string"
)
