"""Default parameters of the jobs.

The defaults describe the bundled sample extract: its CRM pages were pulled
at 2025-03-14 18:00:10 UTC, its tracker pages at 18:05:03 UTC, and the
warehouse refresh that follows loads at 18:00:00 UTC.
"""

# Load time stamped on silver and gold tables, and "now" for overdue checks.
DEFAULT_AS_OF = "2025-03-14T18:00:00Z"
# Time of the CRM extract: the deal window ends here.
CRM_AS_OF = "2025-03-14T18:00:10Z"
# Time of the tracker extract: bookmarks default to seven days before it.
PM_AS_OF = "2025-03-14T18:05:03Z"
# Deals closed within this many days before the extract are kept.
DEAL_WINDOW_DAYS = 540
# Unreadable pages a load may skip before it fails.
BAD_PAGE_ALLOWANCE = 100
# Bookmark of an entity that has none stored: this many days before the extract.
DEFAULT_BOOKMARK_DAYS = 7
# CRM record links.
CRM_LINK_BASE = "https://crm.example.invalid/contacts"
CRM_PORTAL = "4410"
DEAL_OBJECT_TYPE = "0-3"
COMPANY_OBJECT_TYPE = "0-2"
# Planned go-live: this many days after the deal closed.
EXPECTED_GOLIVE_DAYS = 30
