"""Generate fuzzed feeds with frequent key collisions, timestamp ties and invalid values."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.samples import at

# Timestamps on and around each date boundary used by a job, plus one inside a daylight-saving gap.
_BOUNDARIES = (
    "2022-01-01",
    "2023-12-01",
    "2024-01-01",
    "2024-02-01",
    "2024-02-15",
    "2024-03-01",
    "2024-03-10 02:30",
)
_OFFSETS_SECONDS = (
    -86400,
    -1e-6,
    0,
    1e-6,
    0.999999,
    1,
    1800,
    3600,
    7200,
    7200.000001,
    86400 * 3,
)
_TIMESTAMPS = [
    at(boundary) + timedelta(seconds=offset)
    for boundary in _BOUNDARIES
    for offset in _OFFSETS_SECONDS
]
_NAMES = (
    "Ann",
    "Ann",
    "Ann",
    "ann",
    "Ann ",
    "",
    "Йод",
    "Йод",
    'a"b\\c\n\t',
    "🍜",
    None,
)
_AMOUNTS = (
    0,
    1,
    10.02,
    99.99,
    250,
    250,
    1999.99,
    2000,
    2187.5,
    5000,
    "12.30",
    0.005,
    7.125,
)
_BAD_NUMBERS = (None, -1, "x", "1,5", 10**13, 2.5, "", True)
# Payloads that are deliberately not valid JSON objects.
_INVALID_PAYLOADS = ("", "null", "[]", "{", '{"a": 1} x', "undefined")


def generate_fuzzed_feeds(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every feed, honoring only the data contracts on nullability, unique ids and duplicates."""
    rng = Random(seed)
    choice = rng.choice

    def fuzz(edge_cases, default, probability=0.04):
        return choice(edge_cases) if rng.random() < probability else default

    def generate_id(prefix: str, num_keys: int) -> str | None:
        skewed_index = choice([0, rng.randrange(num_keys), rng.randrange(num_keys)])
        return fuzz([None, "", f"{prefix}?"], f"{prefix}{skewed_index}")

    def generate_price() -> Decimal | None:
        return fuzz(
            [None, Decimal(-1)], Decimal(choice(["0", "10.02", "250", "250", "250"]))
        )

    def generate_versions(
        prefix: str, num_keys: int, num_samples: int, generate_values
    ) -> list[tuple]:
        keys = sorted(
            {
                (generate_id(prefix, num_keys) or "", choice(_TIMESTAMPS))
                for _ in range(num_samples)
            }
        )
        unique_rows = [(*key, *generate_values()) for key in keys if "?" not in key[0]]
        return rng.sample(
            unique_rows + unique_rows[::7], len(unique_rows) + len(unique_rows[::7])
        )

    def generate_menu():
        entries = [
            {
                "id": generate_id("p", 14),
                "name": fuzz(_NAMES, "Dish", 0.2),
                "price": generate_price(),
            }
            for _ in range(6)
        ]
        return fuzz([None, [], [None]], entries, 0.1)

    def generate_order():
        status = choice(
            ["CLOSED"] * 6 + ["closed", "CLOSED ", "CANCELLED", "OPEN", None]
        )
        parent_refs = [
            fuzz([None], {"id": generate_id(prefix, num_keys)})
            for prefix, num_keys in (("u", 25), ("r", 6))
        ]
        items = fuzz(
            [None, [], [None]],
            [{"id": "p1", "price": generate_price(), "quantity": 1}],
            0.2,
        )
        placed_at = fuzz(
            [None, datetime(1969, 12, 31, 1, 2, 3, 4)], choice(_TIMESTAMPS)
        )
        return placed_at, status, *parent_refs, generate_price(), items, choice(_NAMES)

    def to_fuzzed_json(fields: dict) -> str:
        sampled_fields = [pair for pair in fields.items() if rng.random() > 0.02]
        return fuzz(
            _INVALID_PAYLOADS,
            json.dumps(
                dict(rng.sample(sampled_fields, len(sampled_fields))),
                ensure_ascii=choice([True, False]),
            ),
        )

    def generate_payment() -> str:
        def generate_line():
            amounts = {
                name: fuzz(_BAD_NUMBERS, choice(_AMOUNTS))
                for name in ("price", "product_cost", "bonus_grant")
            }
            counts = {
                "quantity": fuzz(_BAD_NUMBERS, choice([0, 1, 1, 2, "3"])),
                "bonus_payment": choice([0, 0, 0, 300]),
            }
            return fuzz(
                [None, 5, {}], {"product_id": generate_id("p", 14), **amounts, **counts}
            )

        lines = fuzz(
            [None, [], {}, "text"],
            [generate_line() for _ in range(rng.randrange(1, 5))],
        )
        return to_fuzzed_json(
            {"order_id": generate_id("o", 150), "product_payments": lines}
        )

    def generate_delivery() -> str:
        ids = {
            "delivery_id": generate_id("d", 220),
            "order_id": generate_id("o", 150),
            "courier_id": generate_id("c", 12),
        }
        delivery_ts = fuzz(
            [None, "soon", "2024-02-30 10:00:00", "2024-02-03"],
            choice(_TIMESTAMPS).isoformat(choice(" T")),
        )
        attributes = {
            "address": fuzz([None, "", " ELM 1", "ann"], f"Elm {rng.randrange(900)}"),
            "rate": fuzz([*_BAD_NUMBERS, 6], choice([0, 3, 4, 5, 5, 5, 5, "5"])),
            "tip_sum": fuzz(_BAD_NUMBERS, choice(_AMOUNTS)),
            "route": fuzz([None, 7], {"distance_m": fuzz(_BAD_NUMBERS, 1200)}),
        }
        return to_fuzzed_json({**ids, "delivery_ts": delivery_ts, **attributes})

    def generate_raw_records(num_rows: int, generate_payload) -> list[tuple]:
        ids = sorted(rng.sample(range(10**9), num_rows))
        timestamps = sorted(choice(_TIMESTAMPS) for _ in range(num_rows))
        return [
            (record_id, ts, fuzz([None], generate_payload()))
            for record_id, ts in zip(ids, timestamps)
        ]

    events = generate_raw_records(400, generate_payment)
    return {
        "user_docs": generate_versions(
            "u",
            25,
            110,
            lambda: (choice(_NAMES), fuzz(_NAMES, f"l{rng.randrange(60)}", 0.3)),
        ),
        "restaurant_docs": generate_versions(
            "r", 6, 70, lambda: (fuzz(_NAMES, "Soups", 0.4), generate_menu())
        ),
        "order_docs": generate_versions("o", 150, 420, generate_order),
        "bonus_outbox": [
            (
                event_id - 10**7,
                fuzz(_TIMESTAMPS[:45], ts, 0.1),
                choice(["payment", "Payment"]),
                payload or "",
            )
            for event_id, ts, payload in events
        ],
        "bonus_users": [
            (bonus_user_id, generate_id("u", 25) or "")
            for bonus_user_id in range(-2, 30)
        ],
        "bonus_ranks": [
            (
                rank_id,
                "Rank",
                Decimal("1.00001"),
                Decimal(choice([1, 9, 5000, 5000, 30000])),
            )
            for rank_id in range(-1, 6)
        ],
        "courier_feed": generate_raw_records(
            150,
            lambda: to_fuzzed_json(
                {"_id": generate_id("c", 12), "name": fuzz(_NAMES, "Kim", 0.3)}
            ),
        ),
        "delivery_feed": generate_raw_records(450, generate_delivery),
        "saved_cursors": [
            ("bonus_system_events", '{"last_loaded_id": "500000000"}'),
            ("order_system_orders", '{"last_loaded_ts": "2024-02-15T00:00:00.000001"}'),
            ("order_system_users", '{"last_loaded_ts": "whenever"}'),
            (
                "courier_system_deliveries",
                '{"last_delivery_ts": "2024-02-15 00:00:00.5"}',
            ),
            ("orders", '{"last_update_ts": "2030-01-01 00:00:00"}'),
            (
                "timestamps",
                '{"last_update_ts": null, "last_delivery_ts": "2024-02-01 00:00:00"}',
            ),
        ],
    }
