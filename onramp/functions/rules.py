"""The business rules that label customers, deals and tasks.

Every list is ordered and the first match wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milestone title rules: (label, patterns), tested in this order against the
# lower-cased title.  A pattern matches when the title contains it; '%' stands
# for any run of characters.  No match, or a NULL title, is 'Other'.
MILESTONE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("CS Handoff", ("cs handoff", "customer success handoff")),
    ("Welcome Call", ("welcome%call", "discovery call", "kickoff", "kick-off")),
    ("Welcome Email", ("welcome%email",)),
    ("IM Assignment", ("im assignment", "implementation manager")),
    ("Project Plan", ("project plan",)),
    ("Data Pull", ("data import", "data cut", "data complete", "data pull", "data extract")),
    ("Data Sign Off", ("data sign", "data approval")),
    ("Training", ("training",)),
    ("Go Live", ("go live", "go-live", "golive")),
    ("Sales Handoff", ("sales handoff",)),
)
OTHER = "Other"

# Milestones that the journey summary pivots into date columns, as
# (label, column prefix).  'Sales Handoff' is classified but not pivoted.
PIVOT_MILESTONES: tuple[tuple[str, str], ...] = (
    ("Welcome Email", "welcome_email"),
    ("IM Assignment", "im_assignment"),
    ("Welcome Call", "welcome_call"),
    ("Project Plan", "project_plan"),
    ("Data Pull", "data_pull"),
    ("Training", "training"),
    ("Data Sign Off", "data_signoff"),
    ("Go Live", "golive"),
    ("CS Handoff", "cs_handoff"),
)

# Fleet-size cohorts by daily routes: (inclusive upper bound, label); above the
# last bound is '50+ trucks', NULL is 'Unknown'.
SIZE_COHORTS: tuple[tuple[int, str], ...] = (
    (2, "1-2 trucks"),
    (14, "3-14 trucks"),
    (49, "15-49 trucks"),
)
LARGEST_COHORT = "50+ trucks"
UNKNOWN = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_pattern(pattern: str) -> str:
    """A rule pattern as a SQL LIKE 'contains' pattern.

    Only '%' is a wildcard in rule patterns, so '_' and the escape character
    are matched literally.
    """
    escaped = pattern.replace("\\", "\\\\").replace("_", "\\_")
    return f"%{escaped}%"


def title_matches(lower_title: Column, patterns: Iterable[str]) -> Column:
    """True when the (already lower-cased) title contains any of the patterns."""
    cond = None
    for p in patterns:
        c = lower_title.like(like_pattern(p.lower()))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def milestone_type(title, rules: Sequence[tuple[str, Sequence[str]]] = MILESTONE_RULES) -> Column:
    """Label a task title by the ordered milestone rules, else 'Other'."""
    lowered = F.lower(_col(title))
    expr = None
    for label, patterns in rules:
        cond = title_matches(lowered, patterns)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(OTHER) if expr is None else expr.otherwise(F.lit(OTHER))


def milestone_status(completed_at, status_state) -> Column:
    """Task progress: a completion time or state 'done' is 'Completed'.

    State 'in_progress' is 'In Progress', anything else 'Not Started'.  States
    are compared exactly (case and blanks matter).
    """
    state = _col(status_state)
    return (F.when(_col(completed_at).isNotNull() | (state == F.lit("done")), F.lit("Completed"))
             .when(state == F.lit("in_progress"), F.lit("In Progress"))
             .otherwise(F.lit("Not Started")))


def size_cohort(daily_routes) -> Column:
    """Fleet-size cohort of a deal from its daily routes."""
    r = _col(daily_routes)
    expr = F.when(r.isNull(), F.lit(UNKNOWN))
    for bound, label in SIZE_COHORTS:
        expr = expr.when(r <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(LARGEST_COHORT))


def customer_stage(pm_company_id, crm_company_id) -> Column:
    """Which systems know a customer: tracker ('Implementation'), CRM only, or neither."""
    return (F.when(_col(pm_company_id).isNotNull(), F.lit("Implementation"))
             .when(_col(crm_company_id).isNotNull(), F.lit("Sales Only"))
             .otherwise(F.lit(UNKNOWN)))


def implementation_status(cs_handoff_date, golive_date, welcome_call_date,
                          welcome_email_date, close_date) -> Column:
    """The furthest onboarding step a deal has reached."""
    return (F.when(_col(cs_handoff_date).isNotNull(), F.lit("Complete"))
             .when(_col(golive_date).isNotNull(), F.lit("Go Live Complete"))
             .when(_col(welcome_call_date).isNotNull(), F.lit("In Progress"))
             .when(_col(welcome_email_date).isNotNull(), F.lit("Started"))
             .when(_col(close_date).isNotNull(), F.lit("Pending Start"))
             .otherwise(F.lit(UNKNOWN)))


def is_overdue(completed_at, due_at, as_of: Column) -> Column:
    """True when a task is open and its due time is before ``as_of``; never NULL."""
    due = _col(due_at)
    return F.coalesce(_col(completed_at).isNull() & due.isNotNull() & (due < as_of), F.lit(False))


def milestone_type_sql(title: str, rules: Sequence[tuple[str, Sequence[str]]] = MILESTONE_RULES) -> str:
    """The milestone rules as a SQL CASE expression over a title column."""
    lowered = f"lower({title})"
    parts = []
    for label, patterns in rules:
        cond = " OR ".join(f"{lowered} LIKE '{like_pattern(p.lower())}' ESCAPE '\\'"
                           for p in patterns)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "(CASE " + " ".join(parts) + f" ELSE '{OTHER}' END)"


def size_cohort_sql(routes: str) -> str:
    """The fleet-size cohorts as a SQL CASE expression."""
    parts = [f"WHEN {routes} IS NULL THEN '{UNKNOWN}'"]
    parts += [f"WHEN {routes} <= {bound} THEN '{label}'" for bound, label in SIZE_COHORTS]
    return "(CASE " + " ".join(parts) + f" ELSE '{LARGEST_COHORT}' END)"


def implementation_status_sql() -> str:
    """Implementation status over the journey's date columns, as SQL."""
    return ("(CASE WHEN cs_handoff_date IS NOT NULL THEN 'Complete' "
            "WHEN golive_date IS NOT NULL THEN 'Go Live Complete' "
            "WHEN welcome_call_date IS NOT NULL THEN 'In Progress' "
            "WHEN welcome_email_date IS NOT NULL THEN 'Started' "
            "WHEN close_date IS NOT NULL THEN 'Pending Start' "
            f"ELSE '{UNKNOWN}' END)")
