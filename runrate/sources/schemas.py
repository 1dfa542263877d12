"""Declared schemas of the input tables, with constraints that the source does not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from runrate import vocabulary


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    ``key`` is the natural key, ``optional`` lists the nullable columns, ``allowed`` gives the
    accepted values of enumerated columns and ``foreign_keys`` maps a column to the dimension
    table it references.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The columns that must not be null."""
        return [name for name in self.columns if name not in self.optional]

    def verified(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the declared schema and return it.

        Raises :class:`SchemaMismatch` listing every missing column and mismatched type.
        """
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return df


_SUBSCRIPTION_COLUMNS = {
    "account_id": "string",
    "plan_id": "string",
    "start_date": "date",
    "cancel_date": "date",
    "seats_committed": "bigint",
    "monthly_commit_units": "bigint",
    "estimated_monthly_mrr_usd": "double",
}

_SPECS = (
    TableSpec("calendar_day", {"day": "date"}),
    TableSpec(
        "dim_plan",
        {
            "plan_id": "string",
            "plan_name": "string",
            "pricing_model": "string",
            "list_price_month": "double",
            "unit_rate_usd": "double",
        },
        key=("plan_id",),
        optional=("unit_rate_usd",),
    ),
    TableSpec(
        "dim_account",
        {
            "account_id": "string",
            "segment": "string",
            "region": "string",
            "first_seen_date": "date",
        },
        key=("account_id",),
        allowed={"segment": vocabulary.SEGMENTS, "region": vocabulary.REGIONS},
    ),
    TableSpec(
        "dim_user",
        {
            "user_id": "string",
            "account_id": "string",
            "role": "string",
            "created_date": "date",
        },
        key=("user_id",),
        allowed={"role": vocabulary.ROLES},
        foreign_keys={"account_id": "dim_account"},
    ),
    TableSpec(
        "subscriptions",
        _SUBSCRIPTION_COLUMNS,
        key=("account_id", "plan_id", "start_date"),
        optional=("cancel_date", "seats_committed", "monthly_commit_units"),
        foreign_keys={"account_id": "dim_account", "plan_id": "dim_plan"},
    ),
    TableSpec(
        "subscription_changes",
        {
            "change_id": "bigint",
            "recorded_at": "timestamp_ntz",
            "change_type": "string",
            **_SUBSCRIPTION_COLUMNS,
        },
    ),
    TableSpec(
        "usage_daily",
        {
            "account_id": "string",
            "plan_id": "string",
            "usage_date": "date",
            "billable_units": "bigint",
            "feature_events": "bigint",
            "api_error_flag": "boolean",
        },
        key=("account_id", "plan_id", "usage_date"),
        foreign_keys={"account_id": "dim_account", "plan_id": "dim_plan"},
    ),
    TableSpec(
        "product_events",
        {
            "event_timestamp": "timestamp_ntz",
            "account_id": "string",
            "user_id": "string",
            "event_name": "string",
        },
        allowed={"event_name": vocabulary.EVENT_NAMES},
        foreign_keys={"account_id": "dim_account", "user_id": "dim_user"},
    ),
    TableSpec(
        "invoices",
        {
            "invoice_month": "date",
            "account_id": "string",
            "plan_id": "string",
            "invoice_amount_usd": "double",
            "credit_amount_usd": "double",
        },
        key=("account_id", "plan_id", "invoice_month"),
        foreign_keys={"account_id": "dim_account", "plan_id": "dim_plan"},
    ),
    TableSpec(
        "opportunities",
        {
            "opportunity_id": "string",
            "account_id": "string",
            "source": "string",
            "stage": "string",
            "amount_usd": "double",
            "created_date": "date",
            "closed_date": "date",
        },
        key=("opportunity_id",),
        optional=("closed_date",),
        allowed={
            "source": vocabulary.DEAL_SOURCES,
            "stage": vocabulary.OPEN_STAGES + vocabulary.CLOSED_STAGES,
        },
        foreign_keys={"account_id": "dim_account"},
    ),
    TableSpec(
        "tickets",
        {
            "ticket_id": "string",
            "account_id": "string",
            "category": "string",
            "opened_date": "date",
            "resolved_date": "date",
            "csat_score_1_5": "bigint",
        },
        key=("ticket_id",),
        optional=("resolved_date", "csat_score_1_5"),
        allowed={"category": vocabulary.TICKET_CATEGORIES},
        foreign_keys={"account_id": "dim_account"},
    ),
    # Tables maintained by the finance team.
    TableSpec("plan_margin", {"plan_id": "string", "gross_margin": "double"}),
    TableSpec(
        "acquisition_spend",
        {
            "spend_id": "bigint",
            "spend_date": "date",
            "source": "string",
            "account_id": "string",
            "amount_usd": "double",
        },
    ),
    TableSpec(
        "invoice_lines",
        {
            "line_id": "bigint",
            "invoice_date": "date",
            "account_id": "string",
            "plan_id": "string",
            "charge_type": "string",
            "service_start_date": "date",
            "service_end_date": "date",
            "amount_usd": "double",
            "credit_amount_usd": "double",
        },
    ),
    # Online store web events and orders, limited to the columns the store reports use.
    TableSpec(
        "events", {"ts": "timestamp_ntz", "user_id": "bigint", "event_type": "string"}
    ),
    TableSpec(
        "orders",
        {
            "o_custkey": "bigint",
            "o_totalprice": "double",
            "o_orderdate": "timestamp_ntz",
        },
    ),
)

TABLES = {spec.name: spec for spec in _SPECS}

DIMENSIONS = ("calendar_day", "dim_plan", "dim_account", "dim_user")
FACTS = (
    "subscriptions",
    "usage_daily",
    "product_events",
    "invoices",
    "opportunities",
    "tickets",
)
BASE_TABLES = DIMENSIONS + FACTS

# The warehouse partitions large fact tables by month: table -> (partition column, source column).
MONTHLY_PARTITIONS = {
    "usage_daily": ("usage_month", "usage_date"),
    "product_events": ("event_month", "event_timestamp"),
}
