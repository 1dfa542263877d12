"""Small synthetic tables with a high proportion of edge cases.

Values are sampled from short lists to produce key collisions, ties and rows exactly on month and
window boundaries. Only the source's guarantees hold: a few columns are never null, calendar days
and plans are unique, and changes, postings and lines that share an ID are exact duplicates.
"""

import random
from datetime import date, datetime, time, timedelta

from runrate.vocabulary import EVENT_NAMES

# The malformed values are synthetic, created for the tests.
ACCOUNTS = [f"A{number:02d}" for number in range(36)] + ["", "a01", "A01 ", "Ａ", "😀"]
USERS = [f"U{number:02d}" for number in range(90)] + ["", "u01"]
PLANS = [
    "team",
    "team",
    "pro",
    "pro",
    "usage",
    "usage",
    "free",
    "Pro",
    "team ",
    "none",
    "all",
]
RAW_EVENT_NAMES = [
    *EVENT_NAMES * 4,
    "SIGNUP",
    "Job_Run",
    "API_CALL",
    " api_call",
    "signup\t",
    "",
    "設定",
]
RAW_EVENT_NAMES += ["api_error", "API_ERROR: " + "timeout " * 400]
AMOUNTS = [
    100.0,
    100.0,
    250.5,
    0.1 + 0.2,
    1.005,
    0.004,
    0.0,
    -0.0,
    -100.0,
    -20.125,
    83.335,
    9e3,
]


class _RandomSampler(random.Random):
    def maybe(self, values, null_probability=0.1):
        return None if self.random() < null_probability else self.choice(values)

    def day(self):
        """Sample a date near a month boundary, from before the calendar to past the report date."""
        years, month = divmod(
            self.choice([0, 1, 5, *range(9, 25), 20, 21, 22, 22]) + 11, 12
        )
        return date(2023 + years, month + 1, 1) + timedelta(
            self.choice([-2, -1, -1, 0, 0, 1, 14])
        )

    def instant(self, anchor_date):
        """Sample a timestamp on or near the boundary of a window starting at ``anchor_date``."""
        days = self.choice([-30, -1, 0, 0, 0, 1, 3, 6, 7, 7, 8, 14, 27, 28, 28, 29, 70])
        jitter = timedelta(
            hours=self.choice([0, 0, 10]), microseconds=self.choice([-1, 0, 0, 1])
        )
        return datetime.combine(anchor_date, time()) + timedelta(days) + jitter

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def tables(seed):
    rng = _RandomSampler(seed)
    anchor_dates = {account: rng.day() for account in [*ACCOUNTS, "idle", "silent"]}
    account_by_user = {user: rng.choice(ACCOUNTS) for user in USERS}
    keys = [(rng.choice(ACCOUNTS), rng.choice(PLANS), rng.day()) for _ in range(150)]
    base_tables = {
        "dim_account": _accounts(rng, anchor_dates),
        "dim_user": _generate_users(rng, account_by_user),
        "subscriptions": [
            (*key, *_generate_terms(rng)) for key in rng.choices(keys[:120], k=150)
        ],
        "subscription_changes": _generate_changes(rng, keys[90:]),
        "usage_daily": _generate_usage(rng),
        "product_events": _generate_events(rng, anchor_dates, account_by_user),
        "invoices": _generate_invoices(rng, keys),
        "opportunities": _generate_opportunities(rng),
        "tickets": _generate_tickets(rng),
        "events": _generate_web_events(rng),
        "orders": _generate_orders(rng),
    }
    days = (date(2024, 2, 10) + timedelta(offset) for offset in range(650))
    all_tables = {
        # The calendar lacks a whole month and some single days, and runs past the report date.
        "calendar_day": [
            (day,) for day in days if day.month != 1 and rng.random() > 0.08
        ],
        "dim_plan": [
            ("free", "Free", "seat", 0.0, None),
            ("team", "Seats", "seat", 18.505, None),
            ("pro", "Seats", "seat", 47.0, 1.0),
            ("usage", "Metered", "usage", 0.0, 0.015),
        ],
        **{name: rng.with_copies(rows) for name, rows in base_tables.items()},
        "plan_margin": [("free", 0.0), ("team", 0.785), ("pro", 1.0), ("usage", 0.6)],
        "acquisition_spend": rng.with_copies(_generate_spend(rng)),
        "invoice_lines": rng.with_copies(_generate_invoice_lines(rng, keys)),
    }
    return all_tables | {"usage_daily": all_tables["usage_daily"] + _generate_outage()}


def _generate_outage():
    """Generate an error-free week followed by a two-day outage affecting every account."""
    days = [date(2024, 3, 20) + timedelta(offset) for offset in range(9)]
    return [
        (account, "team", day, 1, 1, day > days[6])
        for day in days
        for account in ACCOUNTS
    ]


def _accounts(rng, anchor_dates):
    return [
        (
            account,
            rng.maybe(
                ["small", "mid", "enterprise", "Small", "mid ", "", "all", "unknown"],
                0.2,
            ),
            rng.maybe(["us", "eu", "apac", "EU", "mars"], 0.2),
            rng.maybe([anchor_dates[account], anchor_dates[account], rng.day()], 0.2),
        )
        for account in rng.choices(list(anchor_dates), k=70)
    ]


def _generate_users(rng, account_by_user):
    return [
        (
            user,
            rng.maybe([account_by_user[user]] * 9 + [rng.choice(ACCOUNTS)]),
            rng.maybe(["admin", "member", "Admin", "viewer"]),
            rng.maybe([rng.day()]),
        )
        for user in rng.choices(USERS, k=100)
    ]


def _generate_terms(rng):
    cancel_date = rng.maybe([rng.day(), rng.day(), rng.day(), date(2099, 12, 31)], 0.15)
    seats = rng.maybe([0, 1, 3, 5, -1], 0.3)
    units = rng.maybe([0, 1, 333], 0.3)
    return cancel_date, seats, units, rng.maybe(AMOUNTS)


def _generate_changes(rng, keys):
    return [
        (
            change_id,
            datetime(2025, 9, 24) + timedelta(weeks=rng.randrange(6)),
            rng.choice(["upsert", "upsert", "delete", "preview", "UPSERT"]),
            *rng.choice(keys),
            *_generate_terms(rng),
        )
        for change_id in rng.sample(range(2**32, 2**32 + 999), 160)
    ]


def _generate_usage(rng):
    return [
        (
            rng.choice(ACCOUNTS[:6] * 8 + ACCOUNTS),
            rng.maybe(PLANS),
            rng.day() + timedelta(rng.choice([0, 0, 1, 2, 3, 4])),
            rng.maybe([0, 7, 200, 201, -40, 2**33]),
            rng.maybe([0, 1, 2, 50]),
            rng.maybe([True, True, False]),
        )
        for _ in range(2000)
    ]


def _generate_events(rng, anchor_dates, account_by_user):
    users = rng.choices(USERS, weights=range(len(USERS)), k=1100) + [USERS[0]] * 500
    return [
        (
            rng.instant(anchor_dates[account_by_user[user]]),
            rng.maybe([account_by_user[user]] * 99 + [rng.choice(ACCOUNTS)], 0.03),
            rng.maybe([user], 0.03),
            rng.maybe(RAW_EVENT_NAMES, 0.03),
        )
        for user in users
    ]


def _generate_invoices(rng, keys):
    return [
        (
            rng.day(),
            account,
            plan,
            rng.maybe(AMOUNTS),
            rng.maybe([0.0, 0.0, 8.255, 500.0]),
        )
        for account, plan, _ in rng.choices(keys, k=300)
    ]


def _generate_opportunities(rng):
    stages = [
        "discovery",
        "evaluation",
        "procurement",
        "won",
        "won",
        "lost",
        "Won",
        "parked",
    ]
    return [
        (
            f"O{rng.randrange(80)}",
            rng.choice(ACCOUNTS),
            rng.maybe(["inbound", "outbound", "partner", "Inbound", "unknown"]),
            rng.maybe(stages),
            rng.maybe(AMOUNTS),
            rng.day(),
            rng.maybe([rng.day()], 0.4),
        )
        for _ in range(200)
    ]


def _generate_tickets(rng):
    opened_dates = [rng.day() for _ in range(200)]
    return [
        (
            f"T{rng.randrange(20)}",
            rng.choice(ACCOUNTS[-8:]),
            rng.maybe(["billing", "bug", "how_to", " Bug ", "", "größe " * 500]),
            day,
            rng.maybe([day + timedelta(days) for days in (-1, 0, 1, 14, 15)], 0.2),
            rng.maybe([-1, 0, 1, 3, 5, 6], 0.3),
        )
        for day in opened_dates
    ]


def _generate_web_events(rng):
    timestamps = [
        datetime(2024, 3, 9) + timedelta(hours=6 * step) for step in range(16)
    ]
    event_types = ["view", "click", "purchase", "VIEW", "click ", "error"]
    return [
        (rng.maybe(timestamps), rng.maybe(range(12)), rng.maybe(event_types))
        for _ in range(400)
    ]


def _generate_orders(rng):
    return [
        (rng.maybe(range(30)), rng.maybe(AMOUNTS), rng.maybe([rng.instant(rng.day())]))
        for _ in range(200)
    ]


def _generate_spend(rng):
    sources = ["inbound", "partner", "Inbound", "self_serve"]
    accounts = [*ACCOUNTS, "unlisted"]
    return [
        (
            posting_id,
            rng.day(),
            rng.maybe(sources),
            rng.maybe(accounts, 0.3),
            rng.maybe(AMOUNTS),
        )
        for posting_id in range(300)
    ]


def _generate_invoice_lines(rng, keys):
    charge_types = ["recurring"] * 4 + [
        "overage",
        "one_time",
        "Recurring ",
        "sales_tax",
    ]
    return [
        (
            line_id,
            rng.day(),
            account,
            rng.maybe([plan]),
            rng.maybe(charge_types),
            rng.maybe([start_date, rng.day()]),
            rng.maybe([start_date, rng.day(), rng.day(), date(2099, 12, 31)]),
            rng.maybe(AMOUNTS),
            rng.maybe([0.0, 0.0, 8.255, 500.0]),
        )
        for line_id, (account, plan, start_date) in enumerate(rng.choices(keys, k=300))
    ]
