"""The documented values of the enumerated columns, and the event sets the metrics are built on."""

# Plans by pricing model.
FREE_PLAN = "free"
SEAT_PLANS = ("team", "pro")
USAGE_PLAN = "usage"

# Attributes of accounts and users.
SEGMENTS = ("small", "mid", "enterprise")
REGIONS = ("us", "eu", "apac")
ROLES = ("admin", "member")

# Product events, in typical user journey order.
EVENT_NAMES = (
    "signup",
    "project_create",
    "invite_sent",
    "file_upload",
    "job_run",
    "api_call",
    "paywall_view",
    "subscribe_click",
)
SIGNUP = "signup"
SUBSCRIBE_CLICK = "subscribe_click"
METERED_EVENTS = ("job_run", "api_call")
FEATURES = ("project_create", "invite_sent", "file_upload", "job_run", "api_call")
ERROR_EVENT_PREFIX = "api_error"

# Qualifying actions for each of the three activation definitions.
ACCOUNT_ACTIONS = ("project_create", "file_upload", "job_run", "api_call")
USER_ACTIONS = ("project_create", "file_upload", "job_run")
ONBOARDING_ACTIONS = ("project_create", "invite_sent", "file_upload")

# Sales deals and support tickets.
DEAL_SOURCES = ("inbound", "outbound", "partner")
OPEN_STAGES = ("discovery", "evaluation", "procurement")
WON = "won"
LOST = "lost"
CLOSED_STAGES = (WON, LOST)
TICKET_CATEGORIES = ("billing", "onboarding", "bug", "how_to", "feature_request")

# Billing ledger charge types that count as revenue.
CHARGE_TYPES = ("recurring", "overage", "one_time")

# Placeholder labels used in reports.
UNKNOWN = "unknown"
OTHER = "other"
NO_PLAN = "none"
ALL = "all"
SELF_SERVE = "self_serve"
