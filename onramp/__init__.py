"""Customer-onboarding analytics on Spark.

Turns landed snapshots of a sales CRM (deals, companies) and a project tracker
(companies, users, tasks, ...) into cleaned silver tables, a star schema and a
per-deal journey summary, plus the ingestion, data-quality and reporting jobs
around them.  Everything is a DataFrame transformation; see ``onramp.jobs`` for
the runnable entry points.
"""

__all__ = ["session", "jobs"]
