"""Required columns and types for each source table. Extra columns are allowed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

Columns = Mapping[str, str]

ORDER_LINE: Columns = {
    "order_no": "string",
    "customer_order_no": "string",
    "distributor_name": "string",
    "region": "string",
    "brand": "string",
    "sku": "string",
    "sales_order_type": "string",
    "remark": "string",
    "order_date": "date",
    "sign_off_time": "timestamp",
    "order_qty": "bigint",
    "delivery_notice_qty": "bigint",
    "prepare_qty": "bigint",
    "outbound_qty": "bigint",
}

SCHEMAS: Mapping[str, Columns] = {
    "distributors": {
        "distributor_code": "string",
        "distributor": "string",
        "distributor_company": "string",
        "region": "string",
        "brand": "string",
        "lead_time_week": "string",
        "status": "string",
    },
    "products": {
        "sku": "string",
        "brand": "string",
        "product_name": "string",
        "category": "string",
        "assortment": "string",
        "price_for_distri": "double",
        "price_for_store": "double",
        "moq": "int",
        "inner_pcs": "int",
    },
    "supply_status": {
        "sku": "string",
        "lifecycle_status": "string",
        "supply_control_status_gt": "string",
    },
    "product_woi": {"sku": "string", "sku_rank": "int", "woi_standard": "double"},
    "sell_through": {
        "distributor_name": "string",
        "store_id": "bigint",
        "product_id": "string",
        "brand": "string",
        "calendar_date": "date",
        "quantity": "bigint",
        "loaded_at": "timestamp",
    },
    "stock_counts": {
        "distributor": "string",
        "prod_id": "string",
        "tagging": "string",
        "stock": "bigint",
        "count_date": "string",
    },
    "targets": {
        "distributor": "string",
        "type_subject": "string",
        "calendar_date": "string",
        "quorelle_target": "double",
        "mivanto_target": "double",
        "tuzelia_target": "double",
    },
    "npd_allocation": {
        "region": "string",
        "sku": "string",
        "calendar_date": "date",
        "allocation": "bigint",
    },
    "po_in_transit": {**ORDER_LINE, "shipment_ach_time": "timestamp"},
    "po_tracking_mtd": ORDER_LINE,
    "po_shipments": {
        **ORDER_LINE,
        "shipment_ach_time": "timestamp",
        "si_qty": "bigint",
        "feed": "string",
    },
    "po_tracking_all": ORDER_LINE,
}

ORDER_TABLES = ("po_in_transit", "po_tracking_mtd", "po_shipments", "po_tracking_all")

# The source types that can be cast to each expected type.
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
COMPATIBLE_TYPES = {
    "int": NUMERIC_TYPES,
    "bigint": NUMERIC_TYPES,
    "double": NUMERIC_TYPES,
    "timestamp": ("timestamp", "timestamp_ntz"),
}


class SchemaError(ValueError):
    """Raised when a source table fails schema validation."""


def check_schemas(actual_schemas: Mapping[str, Columns]) -> None:
    """Validate the given table schemas and raise a single SchemaError listing all errors found."""
    errors = [
        error
        for table, columns in actual_schemas.items()
        for error in find_column_errors(table, columns)
    ]
    errors += _find_feed_type_mismatches(
        {
            table: actual_schemas[table]
            for table in ORDER_TABLES
            if table in actual_schemas
        }
    )
    if errors:
        raise SchemaError("; ".join(errors))


def find_column_errors(table: str, actual_types: Columns) -> list[str]:
    """Return an error message for each missing or incompatible column in a table or one of its files."""
    errors = []
    for column, expected_type in SCHEMAS[table].items():
        if column not in actual_types:
            errors.append(f"{table}.{column} is missing, expected {expected_type}")
        elif actual_types[column].partition("(")[0] not in COMPATIBLE_TYPES.get(
            expected_type, (expected_type,)
        ):
            errors.append(
                f"{table}.{column} is {actual_types[column]}, expected {expected_type}"
            )
    return errors


def _find_feed_type_mismatches(feed_schemas: Mapping[str, Columns]) -> list[str]:
    """Report undeclared columns whose types differ between order feeds. They must match, as the feeds are unioned."""
    types_by_column = defaultdict(dict)
    for table, columns in feed_schemas.items():
        for column in columns.keys() - SCHEMAS[table].keys():
            types_by_column[column][table] = columns[column]
    return [
        f"the order feeds disagree on {column}: "
        + ", ".join(f"{dtype} in {table}" for table, dtype in types.items())
        for column, types in sorted(types_by_column.items())
        if len(set(types.values())) > 1
    ]
