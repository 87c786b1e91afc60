"""Source tables for the tests. All names, emails and addresses are synthetic."""

import random
from datetime import timedelta

from tillworks.period import Period, utc_instant

SMALL_PERIOD = Period.of("2024-01-01", "2024-06-01")


def _parse_rows(columns: str, *rows: tuple) -> list[dict]:
    def parse_value(column, value):
        return utc_instant(value) if value and column.endswith("_at") else value

    return [
        {
            name: parse_value(name, value)
            for name, value in zip(columns.split(), row, strict=False)
        }
        for row in rows
    ]


def small_tables() -> dict[str, list[dict]]:
    """Build five orders whose items each cover an edge case. Only item 19 is invalid: its order is future-dated."""
    orders = _parse_rows(
        "order_id user_id created_at",
        (1, 1, "2023-12-30 10:00"),
        (2, 1, "2024-01-01"),
        (3, 2, "2024-02-28 23:59"),
        (4, 2, "2024-05-31 12:00"),
        (5, 3, "2024-06-01"),
    )
    order_items = _parse_rows(
        "id order_id status sale_price created_at shipped_at delivered_at returned_at",
        (11, 1, "Complete", 20.0, "2024-01-02", "2024-01-03", "2024-01-05"),
        (12, 2, "Complete", 100.0, "2023-12-31 23:00", "2024-01-02", "2024-01-05"),
        (
            13,
            2,
            "Returned",
            50.0,
            "2024-01-01",
            "2024-01-04",
            "2024-01-07",
            "2024-06-10",
        ),
        (14, 3, "Shipped", 0.0, "2024-02-29", "2024-02-29 00:01"),
        (15, 3, "Cancelled", 40.0, "2024-02-29"),
        (16, 3, "Returned", 30.0, "2024-02-29", "2024-03-01", "2024-03-04"),
        (17, 4, "Processing", 80.0, "2024-05-31 12:00"),
        (18, 4, "Processing", 60.0, "2024-06-02"),
        (19, 5, "Processing", 70.0, "2024-05-31 23:00"),
    )
    inventory_items = []
    for item, cost in zip(
        order_items, [10.0, 30.0, 20.0, 5.0, 10.0, 12.0, 20.0, 25.0, 35.0], strict=True
    ):
        item.update(
            inventory_item_id=item["id"],
            product_id=7,
            user_id=orders[item["order_id"] - 1]["user_id"],
        )
        received_at = utc_instant("2023-11-15" if item["id"] == 12 else "2024-01-01")
        inventory_items.append(
            {"id": item["id"], "product_id": 7, "cost": cost, "created_at": received_at}
        )
    return {
        "orders": orders,
        "order_items": order_items,
        "inventory_items": inventory_items,
        "events": _parse_rows(
            "id user_id ip_address created_at", (1, 1, "192.0.2.1", "2024-03-01")
        ),
        "users": _parse_rows(
            "id email first_name",
            (1, "a@example.com", "Ana"),
            (2, "A@example.com", "Bo"),
            (3, None),
        ),
        "products": _parse_rows("id category distribution_center_id", (7, "Coats", 1)),
        "distribution_centers": _parse_rows("id name", (1, "North")),
    }


# Timestamps cluster on and around the jobs' time boundaries, one window length apart, to produce many ties.
ANCHOR_DAYS = (
    "2023-12-02 2024-01-01 2024-01-31 2024-02-01 2024-08-05 2025-01-01 2025-01-02 "
    "2025-04-02 2025-05-01 2025-05-31 2025-06-01 2025-06-08 2025-07-01"
).split()
TIME_OFFSETS = [
    timedelta(minutes=m, microseconds=u)
    for m in (-30, -10, 0, 0, 20, 30, 60, 95)
    for u in (-1, 0, 0, 0, 1)
]
STATUSES = (
    ["Complete"] * 6
    + ["Shipped", "Processing", "Returned", "Cancelled"] * 2
    + ["cancelled", " Shipped", ""]
)
CHANNELS = [
    "Search",
    "Search",
    "Email",
    "email",
    "Social",
    "",
    "start",
    "conversion",
    "Ünknown",
    "～",
    "\U0001f6d2",
]
EDGE_CASE_URIS = (
    "/ /cart /cart#top /Product/3 /product/ /product/3/ /product/003 /product/٣ /product/1234567890123456789 "
    "/product/4?to=MAIL1@example.com /product/5#mail2@example.com /?from=192.0.2.1 /?ip=2001:DB8::1&user=none"
).split() + ["/product/3\n", "/product/6?q=a\nb", ""]


def messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate random low-cardinality data with nulls in every column, duplicate rows and keys, and orphaned keys."""
    rng = random.Random(seed)
    timestamps = [
        utc_instant(day) + offset for day in ANCHOR_DAYS for offset in TIME_OFFSETS
    ]
    timestamps += map(
        utc_instant,
        ["1899-12-30", "1969-12-31 23:59:59.999999", "9999-12-30 23:59:59.999999"] * 4,
    )
    nullable_timestamps = timestamps + [None] * (len(timestamps) // 2)
    lifecycle = {
        "created_at": timestamps,
        "shipped_at": nullable_timestamps,
        "delivered_at": nullable_timestamps,
        "returned_at": nullable_timestamps + [None] * 2000,
    }
    location = {
        "city": ["Ås", "as", ""],
        "state": ["North", "north "],
        "postal_code": ["007", "7"],
    }
    coordinates = {
        "latitude": [-90.0, -33.5, 0.0, 51.25, 95.0],
        "longitude": [-179.5, -3.0, 41.0, 178.0, 181.0],
    }
    prices = [-5.0, 0.0, 9.99, 9.99, 20.0, 35.125, 120.5]

    def generate_rows(num_rows: int, **domains) -> list[dict]:
        rows = [
            {
                name: None if rng.random() < 0.06 else rng.choice(values)
                for name, values in domains.items()
            }
            for _ in range(num_rows)
        ]
        rows += map(dict, rng.choices(rows, k=num_rows // 8))
        rng.shuffle(rows)
        return rows

    customer_ids = [1] * 20 + [*range(1, 45), -(2**63)]
    product_ids = [*range(1, 30), 2**63 - 1]
    tables = {
        "orders": generate_rows(
            120,
            order_id=range(1, 130),
            user_id=customer_ids,
            status=STATUSES,
            gender="FM",
            num_of_item=[1, 2],
            **lifecycle,
        ),
        "order_items": generate_rows(
            400,
            id=range(1, 900),
            order_id=range(1, 135),
            user_id=customer_ids,
            product_id=product_ids,
            inventory_item_id=range(1, 260),
            status=STATUSES,
            sale_price=prices,
            **lifecycle,
        ),
        "inventory_items": generate_rows(
            250,
            id=range(1, 250),
            product_id=product_ids,
            created_at=timestamps,
            sold_at=nullable_timestamps,
            cost=[0.1, 4.3217, 20.0, 61.0007],
            product_name=["Coat"],
            product_brand=["Acme"],
        ),
        "events": generate_rows(
            1500,
            id=range(1, 2000),
            user_id=[1] * 12 + list(range(1, 20)) + [99] + [None] * 10,
            session_id=["crawler"] * 60
            + [f"s{number}" for number in range(200)]
            + ["", "S1"],
            sequence_number=range(1, 12),
            event_type=["product"] * 6
            + ["cart"] * 4
            + ["home", "purchase", "purchase", "Purchase"],
            uri=[f"/product/{product_id}" for product_id in product_ids]
            + EDGE_CASE_URIS,
            browser=["Lynx", "lynx"],
            traffic_source=CHANNELS,
            ip_address=["192.0.2.1", "2001:db8::1", ""],
            created_at=timestamps,
            **location,
        ),
        "users": generate_rows(
            70,
            id=range(1, 42),
            first_name=["Ana"],
            last_name=["Test"],
            street_address=["1 Long\nLane"],
            email=[
                f"mail{number}@example.com" for number in [1, 2] * 5 + list(range(90))
            ]
            + ["", "", "NONE", "NONE"],
            gender="FM",
            age=[-1, 30, 30, 200],
            country=["Aland", "ALAND", "Bland"],
            traffic_source=CHANNELS,
            created_at=timestamps[::200],
            **location,
            **coordinates,
        ),
        "products": generate_rows(
            36,
            id=range(1, 27),
            name=['Coat, "long"', "Écharpe"],
            brand=["Acme", "acme "],
            category=["Coats", "Coats", "Hats", ""],
            department=["Men", "Women"],
            sku=["A1"],
            cost=[4.3217, 20.0],
            retail_price=prices,
            distribution_center_id=range(1, 6),
        ),
        "distribution_centers": generate_rows(
            8, id=range(1, 5), name=["North", "South"], **coordinates
        ),
    }
    change_timestamps = [
        utc_instant(day) + offset
        for day in ("2025-07-01", "2025-07-16", "2025-08-01")
        for offset in TIME_OFFSETS[:6]
    ]
    change_domains = {
        "changed_at": change_timestamps,
        "arrived_at": change_timestamps,
        "operation": ["upsert"] * 5 + ["delete", "delete", "Delete"],
    }
    change_domains |= {
        **lifecycle,
        "created_at": timestamps[::40] + change_timestamps,
        "user_id": customer_ids,
        "status": STATUSES,
    }
    item_domains = {
        "product_id": product_ids,
        "inventory_item_id": range(1, 260),
        "sale_price": prices[:4],
    }
    change_logs = {
        "order_changes": generate_rows(60, order_id=range(95, 140), **change_domains),
        "order_item_changes": generate_rows(
            300,
            id=range(1, 110),
            order_id=range(60, 135),
            **item_domains,
            **change_domains,
        ),
    }
    tables |= {
        name: [row | {"change_id": change_id} for change_id, row in enumerate(log)]
        for name, log in change_logs.items()
    }
    return tables | {
        "erasure_requests": generate_rows(
            8,
            user_id=[2, 3, 5, 7, 99, 1000],
            request_id=[1],
            requested_at=change_timestamps,
        )
    }
