"""Small source tables for tests. All data is synthetic, and much of it is intentionally malformed."""

import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockwright.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BRANDS = {
    "QRL": "QUORELLE",
    "MVT": "MIVANTO",
    "TZL": "TUZELIA",
    "DV": "DREVOSSA",
    "PLV": "PLUVENNE",
}
SKUS = [
    *(f"QRL-{number}" for number in range(105, 121)),
    *(
        f"{code}-00{number}"
        for code in ("MVT", "TZL", "DV", "PLV")
        for number in range(1, 4)
    ),
]
REGIONS = ["West Coast 1", "Outer Metro 2", "Lake Country 3", None]
DISTRIBUTOR_NAMES = [
    "KELDORVA DEPOT",
    "NUVRESK DEPOT",
    "ALDER DÉPÔT",
    "Birch Logística",
    " CEDAR TRADING",
    "ÉLAN SUPPLY",
    "FIR & PARTNERS",
    "GORSE CAFÉ",
    "HAZEL WHOLESALE",
    "",
]
WHITESPACE_PADDING = [" ", "\t", "\xa0", "\N{EM SPACE}", "\n", "\N{IDEOGRAPHIC SPACE} "]
STATUSES = [
    "AVAILABLE",
    "AVAILABLE",
    "AVAILABLE",
    "LIMITED",
    "LIMITED",
    None,
    "stop po",
    " OOS",
    "DISCONTINUED",
]
STOCK_TAGS = [
    "CURRENT STOCK",
    "CURRENT STOCK",
    "CURRENT STOCK",
    "IN TRANSIT",
    "DAMAGED",
]
INVALID_DATES = [None, "", "TBA", "2025-11-31", "2025-12-24 ", "2025-12-24\n", "2026"]
TARGET_DATES = [
    "2025-10-01",
    "2025-10-1",
    "2025-10-31",
    "2025-11-01",
    "2025-10",
    "2025-10-32",
]

RowsByTable = dict[str, list[dict]]


def at(day: date, hour: int = 12) -> datetime:
    return datetime.combine(day, time(hour), UTC)


def append_rows(folder: Path, table: str, rows: list[dict]) -> None:
    """Append `rows` to a source table in `folder` as one Parquet file. Omitted columns are null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        path / f"part-{len(list(path.iterdir())):03}.parquet",
    )


def write_warehouse(folder: Path, rows: RowsByTable) -> Path:
    """Write all source tables; those not in `rows` are empty."""
    for table in SCHEMAS:
        append_rows(folder, table, rows.get(table, []))
    return folder


def read_warehouse(folder: Path) -> RowsByTable:
    return {
        table: pq.read_table(folder / f"{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def single_depot_tables() -> RowsByTable:
    """Return clean tables for one distributor with one regular and one new product, small enough to verify by hand."""
    product = {
        "brand": "QUORELLE",
        "assortment": "Must Have SKU",
        "price_for_store": 15.0,
        "inner_pcs": 12,
    }
    sale = {"distributor_name": "ALDER", "product_id": "QRL-001", "brand": "QUORELLE"}
    qty_by_date = {
        date(2025, 8, 10): 150,
        date(2025, 10, 31): 120,
        date(2025, 11, 22): 20,
    }
    order_line = {
        "distributor_name": "ALDER",
        "region": REGIONS[0],
        "brand": "QUORELLE",
        "order_date": date(2025, 11, 21),
    }
    order_line["sales_order_type"] = "GT Direct Purchase"
    distributor = {
        "distributor_code": "D1",
        "distributor": "ALDER",
        "region": REGIONS[0],
        "brand": "QRL",
    }
    stock_count = {
        "distributor": "ALDER",
        "prod_id": "QRL-001",
        "tagging": "CURRENT STOCK",
    }
    target = {"distributor": "ALDER", "type_subject": "SELL IN"}
    return {
        "distributors": [{**distributor, "lead_time_week": "1", "status": "Active"}],
        "products": [
            {**product, "sku": "QRL-001", "price_for_distri": 10.0},
            {**product, "sku": "QRL-120", "price_for_distri": 20.0},
            {**product, "sku": "MVT-001", "brand": "MIVANTO"},
        ],
        "supply_status": [{"sku": "QRL-001", "supply_control_status_gt": "LIMITED"}],
        "product_woi": [
            {"sku": sku, "woi_standard": 4.0} for sku in ("QRL-001", "QRL-120")
        ],
        "sell_through": [
            {**sale, "calendar_date": day, "quantity": qty, "loaded_at": at(day)}
            for day, qty in qty_by_date.items()
        ],
        "stock_counts": [{**stock_count, "stock": 50, "count_date": "2025-11-20"}],
        "targets": [
            {**target, "calendar_date": "2025-10-01", "quorelle_target": 1200.0},
            {**target, "calendar_date": "2025-11-01", "quorelle_target": 5000.0},
        ],
        "npd_allocation": [
            {
                "region": REGIONS[0],
                "sku": "QRL-120",
                "calendar_date": date(2025, 11, 1),
                "allocation": 100,
            }
        ],
        "po_in_transit": [
            {
                **order_line,
                "order_no": "SO1",
                "sku": "QRL-001",
                "order_qty": 24,
                "outbound_qty": 12,
            }
        ],
        "po_tracking_mtd": [
            {**order_line, "order_no": "SO2", "sku": "QRL-120", "order_qty": 15}
        ],
    }


def edge_case_depot_tables() -> RowsByTable:
    """Extend `single_depot_tables` with null keys, conflicting duplicate keys and inconsistent sales and stock keys."""
    rows = single_depot_tables()
    depot, product, sale, stock_count = (
        rows[t][0] for t in ("distributors", "products", "sell_through", "stock_counts")
    )
    rows["distributors"] += [
        {**depot, "lead_time_week": "2"},
        {**depot, "distributor_code": None},
        {**depot, "distributor_code": "D2", "distributor": None},
    ]
    rows["products"] += [
        {**product, "price_for_distri": 11.0},
        {**product, "sku": None},
    ]
    rows["sell_through"].append({**sale, "brand": None, "quantity": 30})
    rows["stock_counts"].append({**stock_count, "distributor": "Alder ", "stock": 5})
    return rows


class DirtyWarehouseGenerator:
    """Generate tables with low-cardinality keys so that nulls, duplicates and spelling variants often collide."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> RowsByTable:
        order_lines = [self.order_line() for _ in range(500)]
        rows = {
            "distributors": [
                self.distributor(index, name)
                for index, name in enumerate(
                    [*DISTRIBUTOR_NAMES, *DISTRIBUTOR_NAMES[:4], None]
                )
            ],
            "products": [self.product(sku) for sku in [*SKUS, "qrl-105", "MVT-001 "]],
            "supply_status": [self.status() for _ in range(30)],
            "product_woi": [self.standard(sku) for sku in [*SKUS[1:], *SKUS[::6]]],
            "sell_through": [self.sale() for _ in range(2500)],
            "stock_counts": [self.count() for _ in range(450)],
            "targets": [self.target() for _ in range(40)],
            "npd_allocation": [self.allocation() for _ in range(45)],
            "po_in_transit": self.feed(order_lines, 200),
            "po_tracking_mtd": self.feed(order_lines, 250),
            "po_shipments": [
                {**line, "feed": self.pick("mtd", "all", "all", "other")}
                for line in self.feed(order_lines, 300)
            ],
            "po_tracking_all": self.feed(order_lines, 400),
        }
        return {
            table: records + self.random.sample(records, len(records) // 12)
            for table, records in rows.items()
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value):
        return None if self.random.random() < 0.04 else value

    def day(self, start: date, end: date) -> date:
        return start + timedelta(self.random.randint(0, (end - start).days))

    def spelt(self, text: str | None) -> str | None:
        """Return `text`, occasionally with its case changed or whitespace padding added."""
        if text is None or self.random.random() > 0.12:
            return text
        padded = (
            self.pick(*WHITESPACE_PADDING) + text,
            text + self.pick(*WHITESPACE_PADDING),
        )
        return self.pick(text.lower(), text.title(), text.upper(), *padded)

    def name(self) -> str | None:
        return self.maybe(
            self.spelt(
                self.pick(
                    *DISTRIBUTOR_NAMES,
                    DISTRIBUTOR_NAMES[0],
                    "BRAMVIK DEPOT",
                    "SOLTHREN DEPOT",
                    "NOT IN MASTER",
                )
            )
        )

    def distributor(self, index: int, name: str | None) -> dict:
        return {
            "distributor_code": f"D{index:02}",
            "distributor": (
                name if index < len(DISTRIBUTOR_NAMES) + 2 else name and name.lower()
            ),
            "distributor_company": self.maybe(f"Group {index % 4}"),
            "region": REGIONS[index % len(REGIONS)] if name else REGIONS[0],
            "brand": self.maybe(
                self.pick(
                    "QRL",
                    "qrl/mvt",
                    "TZL & QRL & MVT",
                    "DV, QRL, QRL",
                    "MVT",
                    "PLV,QRL,TZL",
                )
            ),
            "lead_time_week": self.pick(
                "1", "2", "1.5", " .5e1 ", "-4", "1,5", "NaN", "1e999", "2d", "", None
            ),
            "status": {7: "Inactive", 8: "active"}.get(index, "Active"),
        }

    def product(self, sku: str) -> dict:
        price = self.pick(0.0, 999.99, 1250.5, 4000.0, 25700.0, 31000.0, 88250.0)
        return {
            "sku": sku,
            "brand": self.maybe(self.spelt(BRANDS[sku.upper().partition("-")[0]])),
            "product_name": self.maybe(f"Crème {sku}"),
            "category": self.maybe("Face Care"),
            "assortment": self.maybe(
                self.spelt(
                    self.pick("Must Have SKU", "Best Selling SKU", "Popular SKU")
                )
            ),
            "price_for_distri": self.maybe(price),
            "price_for_store": self.maybe(price * 1.25),
            "moq": self.maybe(12),
            "inner_pcs": self.pick(None, 0, -6, 1, 6, 12, 12, 50, 51),
        }

    def status(self) -> dict:
        return {
            "supply_control_status_gt": self.pick(*STATUSES),
            "sku": self.spelt(self.pick(*SKUS)),
            "lifecycle_status": self.maybe("REGULAR"),
        }

    def standard(self, sku: str) -> dict:
        weeks = self.pick(0.0, 3.0, 4.0, 4.0, 4.5, 6.0, 8.0)
        return {
            "sku": self.spelt(sku),
            "sku_rank": self.maybe(self.random.randint(1, 99)),
            "woi_standard": self.maybe(weeks),
        }

    def sale(self) -> dict:
        sku = self.pick(*SKUS)
        sale_date = self.day(date(2025, 2, 25), date(2025, 12, 3))
        load_date = min(
            sale_date + timedelta(self.pick(0, 1, 1, 1, 2, 45)), date(2025, 11, 25)
        )
        return {
            "distributor_name": self.name(),
            "store_id": self.maybe(self.random.randint(1, 40)),
            "product_id": self.maybe(self.spelt(sku)),
            "brand": self.maybe(self.spelt(BRANDS[sku.partition("-")[0]])),
            "calendar_date": self.maybe(sale_date),
            "quantity": self.maybe(
                self.pick(-30, -5, 0, 5, 5, 12, 30, 30, 47, 90, 211)
            ),
            "loaded_at": at(load_date, self.pick(0, 1, 23)),
        }

    def count(self) -> dict:
        name = self.name()
        dates_by_initial = {
            "K": "2025-11-9",
            "N": "2025-10-28",
            "A": "2025-11-14",
            "B": None,
            "C": "2025-12-2",
            "F": "2025-11-03",
        }
        count_date = dates_by_initial.get(
            (name or "").strip().upper()[:1], "2025-11-10"
        )
        return {
            "distributor": name,
            "prod_id": self.maybe(self.spelt(self.pick(*SKUS, " "))),
            "tagging": self.maybe(self.spelt(self.pick(*STOCK_TAGS))),
            "stock": self.maybe(self.pick(-9, 0, 3, 5, 14, 28, 60, 150)),
            "count_date": self.pick(*[count_date] * 9, *INVALID_DATES),
        }

    def target(self) -> dict:
        columns = ("quorelle_target", "mivanto_target", "tuzelia_target")
        values = {
            column: self.maybe(self.pick(0.0, 2e6, 9e6, 2e7, 4e7, 9e8))
            for column in columns
        }
        return {
            "distributor": self.name(),
            "type_subject": self.maybe(
                self.spelt(self.pick("SELL IN", "SELL IN", "SELL IN", "SELL OUT"))
            ),
            "calendar_date": self.maybe(self.pick(*TARGET_DATES)),
            **values,
        }

    def allocation(self) -> dict:
        return {
            "region": self.spelt(self.pick(*REGIONS, "No Distributors 9")),
            "sku": self.maybe(self.spelt(self.pick(*SKUS[10:17], "QRL-999"))),
            "calendar_date": self.maybe(
                date(2025, self.pick(9, 9, 10, 11, 11), self.pick(1, 30))
            ),
            "allocation": self.pick(None, 0, 15, 120, 120, 400, 2000),
        }

    def order_line(self) -> dict:
        order_number = self.random.randint(1, 60)
        sku = self.pick(*SKUS, *SKUS[10:16])
        suffix = self.pick(
            "", "", "", "_RES", "_RES1", "_RES12", "_res", "_RES_RES", "_RES\n"
        )
        return {
            "order_no": self.maybe(f"SO{order_number}"),
            "customer_order_no": self.maybe(f"PO/{order_number}{suffix}"),
            "distributor_name": self.name(),
            "region": self.spelt(self.pick(*REGIONS)),
            "brand": self.maybe(self.spelt(BRANDS[sku.partition("-")[0]])),
            "sku": self.maybe(self.spelt(sku)),
            "sales_order_type": self.maybe(
                self.spelt(self.pick(*["GT Direct Purchase"] * 6, "GT Return"))
            ),
            "remark": self.pick(None, None, "call first;\nrear gate "),
            "order_date": self.maybe(self.day(date(2025, 9, 15), date(2025, 11, 25))),
            "order_qty": self.maybe(self.pick(-12, 0, 6, 12, 48)),
        }

    def feed(self, order_lines: list[dict], size: int) -> list[dict]:
        """Sample `order_lines` with replacement, adding random fulfillment quantities and a sign-off time to each."""
        qty_columns = ("delivery_notice_qty", "prepare_qty", "outbound_qty")
        sign_off_range = (date(2025, 10, 26), date(2025, 11, 16))
        return [
            {
                **line,
                **{column: self.pick(None, 0, 0, -2, 4, 9) for column in qty_columns},
                "sign_off_time": self.pick(
                    None, at(self.day(*sign_off_range), self.pick(0, 23))
                ),
            }
            for line in self.random.choices(order_lines, k=size)
        ]
