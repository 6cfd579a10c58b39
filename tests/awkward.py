"""Small randomized tables with ties, nulls, duplicates, boundary values and one hot key.

All data is synthetic, including the malformed payloads and CSV lines.
"""

import random
from datetime import date, datetime, timedelta

from tests.building import (
    alert,
    booking,
    contract,
    deal,
    decision,
    envelope,
    event,
    reading,
)

ACCOUNTS = [f"A{index}" for index in range(14)] + [
    "a1",
    "A1 ",
    "",
    "Ä",
    "\U0001f600",
    "Ａ",
    "7",
]
REGIONS = ["NA", "NA", "NA", "EU", "EU", "AP", "ME", "na", "EU ", "ZZ"]
FAMILIES = ["kit", "kit", "desk", "vault", ""]
NAMES = [
    None,
    "",
    " padded ",
    'Say "when"',
    "a,b",
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "NA",
    "Zé",
]
SEGMENTS = ["enterprise", "mid-market", "commercial", "Enterprise", "unknown", None]
RENEWAL_DATES = [
    None,
    "2025-01-01",
    "2026-04-01",
    "2026-07-20",
    "2026-07-21",
    "2026-10-01",
]
STAGES = ["discover", "proposal", "proposal", "proposal", "commit", "Commit", None]
SLIPPAGE = ["high", "high", "high", "medium", "low", "HIGH", " high", None]
AMOUNTS = [None, 0, 100, 100, 100.5, 99.99, 101.25, -250, 2500.05, 803500.5]
COMMIT_PROBABILITIES = [None, -0.1, 0, 0.249, 0.25, 0.35, 0.5, 0.58, 0.75, 1, 1.25]
SNAPSHOT_DAYS = [
    "2025-06-30",
    "2025-07-01",
    "2025-09-25",
    "2025-12-25",
    "2026-01-25",
    "2026-03-25",
]
EVENT_VALUES = [
    10,
    10,
    2.675,
    -4.5,
    0,
    None,
    "7.125",
    " 1e2 ",
    "n/a",
    "",
    True,
    "NaN",
    "1d",
    1.005,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "timed out",
    '{"records": [{',
    '{"alerts": 3}',
]


class _RandomDataGenerator(random.Random):
    def account(self):
        return "A0" if self.random() < 1 / 3 else self.choice(ACCOUNTS)

    def day(self, end_date, periods, step=1):
        return date.fromisoformat(end_date) - timedelta(
            days=step * self.randrange(periods)
        )

    def loaded(self, day):
        delay = timedelta(days=self.choice([-1, 0, 1, 1, 1, 2, 40, 100]))
        return datetime.fromisoformat(str(day)) + delay

    def sent(self):
        offset = timedelta(
            hours=3 * self.randrange(60), microseconds=self.choice([0, 0, 1])
        )
        return datetime(2026, 1, 28) + offset

    def with_repeats(self, rows):
        with_duplicates = rows + self.sample(rows, len(rows) // 8) + rows[:1] * 12
        self.shuffle(with_duplicates)
        return with_duplicates

    def contract(self, account):
        return contract(
            account,
            self.choice(REGIONS),
            self.choice([None, 0, 74_999.99, 75_000, 250_000, 250_000, 10_001]),
            self.choice(RENEWAL_DATES),
            account_name=self.choice(NAMES),
            segment=self.choice(SEGMENTS),
            product_family=self.choice([*FAMILIES, None]),
        )

    def booking(self):
        booking_date = self.day("2026-03-28", self.choice([10, 30, 240]), step=2)
        return booking(
            booking_date,
            self.account(),
            self.choice(AMOUNTS),
            self.choice([None, 0, 150, 400_000, 900_000]),
            self.choice(REGIONS),
            product_family=self.choice(FAMILIES),
            discount_pct=self.choice([None, -0.05, 0, 0.125, 0.999, 1]),
            channel=self.choice(["direct", " Direct ", "PARTNER", "", " ", None]),
            loaded_at=self.loaded(booking_date),
        )

    def deal(self):
        snapshot_date = self.choice(SNAPSHOT_DAYS + SNAPSHOT_DAYS[-1:])
        close_date = date.fromisoformat(snapshot_date) + timedelta(
            days=self.choice([-1, 0, 30, 31, 60, 120, 121])
        )
        return deal(
            snapshot_date,
            f"O{self.randrange(60) if self.random() < 0.8 else 0}",
            self.account(),
            self.choice(AMOUNTS),
            self.choice(COMMIT_PROBABILITIES),
            self.choice(SLIPPAGE),
            region_code=self.choice(REGIONS),
            stage_name=self.choice(STAGES),
            expected_close_date=self.choice(
                [close_date, close_date, close_date, None, "2099-12-31"]
            ),
            loaded_at=self.loaded(snapshot_date),
        )

    def reading(self):
        usage_date = self.day("2026-03-22", self.choice([1, 6, 18, 36]), step=7)
        return reading(
            usage_date,
            self.account(),
            self.choice([None, 0, 11, 12, 30]),
            self.choice([None, 0, 75.99, 76, 95.5, 100]),
            self.choice([None, 0, 8, 10, 40]),
            weekly_sessions=self.choice([None, 0, 70, 200]),
            loaded_at=self.loaded(usage_date),
        )

    def decision(self, decision_id):
        return decision(
            decision_id,
            self.day("2026-03-20", 250),
            self.account(),
            self.choice([0, 0, 1, 1, None, 2]),
            self.choice([None, 0, 100, 99.99, 250_000]),
            self.choice(RENEWAL_DATES),
        )

    def event(self):
        event_date = self.day("2026-03-28", 45, step=2).isoformat()
        return event(
            self.choice(
                [event_date] * 8
                + [f" {event_date}\n", "2026-02-30", "2026-2-1", "", None]
            ),
            self.choice([self.account()] * 8 + [7, None, "\t"]),
            self.choice(EVENT_VALUES),
            self.choice(["booking", "usage"] * 4 + [" booking\t", "Usage", None]),
        )

    def alert(self):
        return alert(
            self.choice([self.account()] * 8 + [7, None]),
            self.choice(["high", "high", "High", " high", "medium", "", "élevé", None]),
            self.choice(NAMES),
        )

    def envelopes(self, array_field, item_factory):
        def generate_items():
            return [
                self.choice([item_factory()] * 20 + [{}, None, 5])
                for _ in range(self.randrange(8))
            ]

        well_formed = [
            envelope(envelope_id, self.sent(), **{array_field: generate_items()})
            for envelope_id in range(120)
        ]
        malformed = [
            envelope(200 + index, self.sent(), payload)
            for index, payload in enumerate(MALFORMED_PAYLOADS)
        ]
        return self.with_repeats(well_formed + malformed)


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    contract_versions = {
        account: [rng.contract(account) for _ in range(3)] for account in ACCOUNTS
    }
    updates = [
        {
            "update_id": update_id,
            "effective_at": f"{rng.day('2026-03-28', 25, step=4)} {rng.choice(['00', '18'])}:00",
            **rng.choice(contract_versions[rng.account()]),
        }
        for update_id in range(90)
    ]
    regions = [
        (1, "NA", "North", "AMER"),
        (4, "EU", "Old World", "EMEA"),
        (9, "me", "Me", "EMEA"),
    ]
    return {
        "dim_region": [
            dict(
                zip(
                    ("region_id", "region_code", "region_name", "planning_group"),
                    region,
                )
            )
            for region in regions
        ],
        "customer_contracts": [
            contract_versions[account][0] for account in ACCOUNTS if account != "A3"
        ],
        "contract_updates": rng.with_repeats(updates),
        "daily_bookings": rng.with_repeats([rng.booking() for _ in range(400)]),
        "opportunity_snapshots": rng.with_repeats([rng.deal() for _ in range(500)]),
        "product_usage": rng.with_repeats([rng.reading() for _ in range(300)]),
        "signal_envelopes": rng.envelopes("records", rng.event),
        "alert_envelopes": rng.envelopes("alerts", rng.alert),
        "booking_csv_lines": [
            {"file_name": "a.csv", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(
                ["header", "2026-01-05,NA,A0,kit,1,2,0.1,x", '"', ""], 1
            )
        ],
        "renewal_outcomes": [
            {
                "account_id": account,
                "decision_date": rng.day("2026-03-20", 250),
                "churned": rng.choice([0, 0, 1, 1, None, 2]),
            }
            for account in ACCOUNTS[2:]
        ],
        "opportunity_outcomes": [
            {
                "opportunity_id": f"O{index}",
                "closed_date": rng.choice([rng.day("2026-03-24", 250), "2025-12-25"]),
                "won": rng.choice([0, 0, 1, 1, None, 2]),
            }
            for index in range(5, 65)
        ],
        "renewal_decisions": rng.with_repeats(
            [rng.decision(decision_id) for decision_id in range(80)]
        ),
    }
