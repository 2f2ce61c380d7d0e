"""Declared schemas, logical keys and storage layout of the warehouse model.

Raw extracts keep money as decimal(18,2) and rates as decimal(12,6); reports widen both to
decimal(24,6), which keeps its scale through sums, differences and products with quantities.
Timestamps are UTC instants. Keys are logical only: nothing enforces them, so every job
expects repeats and orphans.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Declared column names and types of each landed table, in stored order.
TABLE_DDL = {
    "category": "category_id BIGINT, category_name STRING, parent_id BIGINT, "
    "created_at TIMESTAMP, updated_at TIMESTAMP",
    "party": "party_id BIGINT, party_type STRING, tax_id_type STRING, tax_id STRING, "
    "country_code STRING, created_at TIMESTAMP, updated_at TIMESTAMP",
    "item": "item_id BIGINT, seller_id BIGINT, category_id BIGINT, title STRING, status STRING, "
    "price DECIMAL(18,2), currency STRING, created_at TIMESTAMP, updated_at TIMESTAMP",
    "item_scd": "item_id BIGINT, seller_id BIGINT, category_id BIGINT, status STRING, "
    "price DECIMAL(18,2), currency STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, "
    "is_current BOOLEAN",
    "item_change": "item_id BIGINT, op STRING, seller_id BIGINT, category_id BIGINT, status STRING, "
    "price DECIMAL(18,2), currency STRING, changed_at TIMESTAMP, landed_at TIMESTAMP",
    "purchase_order": "order_id BIGINT, customer_id BIGINT, seller_id BIGINT, order_status STRING, "
    "created_at TIMESTAMP, updated_at TIMESTAMP",
    "order_item": "order_id BIGINT, order_item_id BIGINT, item_id BIGINT, quantity BIGINT, "
    "unit_price DECIMAL(18,2), discount_amount DECIMAL(18,2), created_at TIMESTAMP, "
    "updated_at TIMESTAMP",
    "payment": "payment_id BIGINT, order_id BIGINT, paid_amount DECIMAL(18,2), currency STRING, "
    "payment_status STRING, paid_at TIMESTAMP",
    "invoice": "invoice_id BIGINT, order_id BIGINT, buyer_party_id BIGINT, seller_party_id BIGINT, "
    "issue_date DATE, invoice_status STRING, total_invoiced DECIMAL(18,2), "
    "created_at TIMESTAMP, updated_at TIMESTAMP",
    "invoice_item": "invoice_id BIGINT, invoice_item_id BIGINT, order_id BIGINT, "
    "order_item_id BIGINT, item_id BIGINT, quantity BIGINT, net_amount DECIMAL(18,2), "
    "gross_amount DECIMAL(18,2), created_at TIMESTAMP, updated_at TIMESTAMP",
    "tax_calculation": "invoice_id BIGINT, invoice_item_id BIGINT, tax_type STRING, "
    "taxable_base DECIMAL(18,2), tax_rate DECIMAL(12,6), tax_amount DECIMAL(18,2), "
    "jurisdiction STRING, created_at TIMESTAMP",
    "alert_pages": "page_offset BIGINT, attempt INT, http_status INT, body STRING, "
    "fetched_at TIMESTAMP",
    "alert_responses": "alert_id STRING, attempt INT, http_status INT, body STRING, "
    "fetched_at TIMESTAMP",
}

# The change feed only serves to build a history; the warehouse model is all other tables.
MODEL_TABLES = tuple(name for name in TABLE_DDL if name != "item_change")

# Logical key of each table.
TABLE_KEYS = {
    "category": ("category_id",),
    "party": ("party_id",),
    "item": ("item_id",),
    "item_scd": ("item_id", "valid_from"),
    "purchase_order": ("order_id",),
    "order_item": ("order_id", "order_item_id"),
    "payment": ("payment_id",),
    "invoice": ("invoice_id",),
    "invoice_item": ("invoice_id", "invoice_item_id"),
    "tax_calculation": ("invoice_id", "invoice_item_id", "tax_type"),
    "alert_pages": ("page_offset", "attempt"),
    "alert_responses": ("alert_id", "attempt"),
}

# Business-date column each fact table is partitioned by, and the keys rows are clustered on.
PARTITION_DATE = {
    "item_scd": "valid_from",
    "purchase_order": "created_at",
    "order_item": "created_at",
    "payment": "paid_at",
    "invoice": "issue_date",
    "invoice_item": "created_at",
    "tax_calculation": "created_at",
}

CLUSTER_KEYS = {
    "item_scd": ("item_id", "valid_from"),
    "purchase_order": ("order_id",),
    "order_item": ("order_id", "order_item_id"),
    "payment": ("order_id", "payment_id"),
    "invoice": ("order_id", "invoice_id"),
    "invoice_item": ("invoice_id", "invoice_item_id"),
    "tax_calculation": ("invoice_id", "invoice_item_id", "tax_type"),
}

AUDIT_ITEM_DAILY_DDL = (
    "snapshot_date DATE, item_id BIGINT, seller_id BIGINT, category_id BIGINT, "
    "price DECIMAL(24,6), status STRING, run_id STRING, inserted_at TIMESTAMP, row_hash STRING"
)

# Fifteen columns of a flattened alert, in the extractor's column order.
ALERT_COLUMNS = (
    "alert_id",
    "type_of_alert",
    "status",
    "assigned_to_name",
    "creation_date",
    "resolution_date",
    "impact_level",
    "sla_hours",
    "jurisdiction",
    "category",
    "tax_code",
    "monetary_exposure",
    "has_invoice_linked",
    "order_id",
    "invoice_id",
)

ALERTS_TEXT_DDL = (
    "alert_id STRING, type_of_alert STRING, status STRING, assigned_to_name STRING, "
    "creation_date STRING, resolution_date STRING, impact_level STRING, sla_hours INT, "
    "jurisdiction STRING, category STRING, tax_code STRING, monetary_exposure DOUBLE, "
    "has_invoice_linked BOOLEAN, order_id STRING, invoice_id STRING"
)

ALERTS_TYPED_DDL = ALERTS_TEXT_DDL.replace(
    "creation_date STRING, resolution_date STRING",
    "creation_date TIMESTAMP, resolution_date TIMESTAMP",
)


def schema_of(name: str) -> StructType:
    """The declared StructType of a landed table."""
    return StructType.fromDDL(TABLE_DDL[name])
